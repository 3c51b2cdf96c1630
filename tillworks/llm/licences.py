"""Licence detection using a word-level generalised suffix automaton of licence texts.

Each document is streamed through the automaton once, regardless of the number of licences, to find
the longest match ending at each word. Long matches that appear in the same order in the document
and a template are chained, so a text with substituted names, renumbered clauses or an omitted
sentence still covers most of its template.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.llm.licence_texts import BASE_PHRASES, NOTICES, TEMPLATES
from tillworks.llm.suffix_automaton import SuffixAutomaton
from tillworks.llm.tasks import flat_map_rows

BASE = "base"
NOTICE = "notice"
TEMPLATE = "template"

# A word is a run of ASCII letters, ASCII digits and non-ASCII bytes.
_WORD_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_SPANS_SCHEMA = (
    "array<struct<label string, kind string, start long, end long, coverage double>>"
)


class Span(NamedTuple):
    """A match at zero-based word offsets [start, end), with the fraction of its pattern covered."""

    label: str
    kind: str
    start: int
    end: int
    coverage: float


class _Match(NamedTuple):
    """A match of `length` words ending at `end` in the document and `template_end` in a template."""

    end: int
    template_end: int
    length: int


class LicenceMatcher:
    """Matches phrases exactly, and templates approximately by chaining exact matches.

    A chain consists of matches of at least `min_match` words, at most `max_gap` words apart in the
    document, and must cover at least `min_coverage` of its template. Overlapping chains are ranked
    by matched minus unmatched template words, with ties broken by template order.
    """

    def __init__(
        self,
        base_phrases: Mapping[str, str] = BASE_PHRASES,
        notices: Mapping[str, str] = NOTICES,
        templates: Mapping[str, str] = TEMPLATES,
        min_match: int = 4,
        max_gap: int = 40,
        min_coverage: float = 0.5,
    ):
        patterns_by_kind = {BASE: base_phrases, NOTICE: notices, TEMPLATE: templates}
        self._names = [
            (label, kind)
            for kind, patterns in patterns_by_kind.items()
            for label in patterns.values()
        ]
        self._wordings = [
            tokenize_licence_text(text.encode())
            for text in chain(*patterns_by_kind.values())
        ]
        self._automaton = SuffixAutomaton(self._wordings)
        self._shortest = min([min_match, *map(len, self._wordings)])
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage

    def spans(self, words: list[bytes]) -> list[Span]:
        """Return all phrase matches and the best template chains in `words`, sorted by position."""
        spans = []
        matches = defaultdict(list)
        for end, max_length, state in self._automaton.matching_statistics(
            words, self._shortest
        ):
            occurrences = self._automaton.occurrences(state, max_length, self._shortest)
            for (pattern_id, pattern_end), length in occurrences.items():
                (label, kind), pattern = (
                    self._names[pattern_id],
                    self._wordings[pattern_id],
                )
                if kind != TEMPLATE:
                    if length == len(pattern):
                        spans.append(Span(label, kind, end - length, end, 1.0))
                elif length >= self._min_match:
                    lookahead = pattern[pattern_end : pattern_end + 1]
                    if not lookahead or lookahead != words[end : end + 1]:
                        matches[pattern_id].append(_Match(end, pattern_end, length))
        if matches:
            spans += self._best_chains(matches, len(words))
        return sorted(spans, key=lambda span: (span.start, span.end, span.label))

    def _best_chains(
        self, matches: dict[int, list[_Match]], n_words: int
    ) -> Iterator[Span]:
        candidates = []
        for pattern_id, template_matches in matches.items():
            template_length = len(self._wordings[pattern_id])
            for n_covered, start, end in _chain_matches(
                template_matches, self._max_gap
            ):
                if n_covered >= self._min_coverage * template_length:
                    span = Span(
                        *self._names[pattern_id],
                        start,
                        end,
                        n_covered / template_length,
                    )
                    candidates.append(
                        (template_length - 2 * n_covered, pattern_id, span)
                    )
        selected_mask = bytearray(n_words)
        for *_, span in sorted(candidates):
            if not any(selected_mask[span.start : span.end]):
                selected_mask[span.start : span.end] = b"\1" * (span.end - span.start)
                yield span


def tokenize_licence_text(text: bytes | None) -> list[bytes]:
    """Split UTF-8 text into words, lowercasing ASCII letters only."""
    return (text or b"").translate(_WORD_TRANSLATION_TABLE).split()


def scan_licences(docs: DataFrame, matcher: LicenceMatcher | None = None) -> DataFrame:
    """Return `doc_id`, `n_words` and licence `spans` for each row's full `text`, without a shuffle.

    A null or empty text has no words and no spans. Input rows are not deduplicated.
    """
    matcher = matcher or LicenceMatcher()

    def scan_document(doc_id: int | None, text: bytes | None) -> Iterator[tuple]:
        words = tokenize_licence_text(text)
        yield doc_id, len(words), matcher.spans(words)

    texts = docs.select("doc_id", col("text").cast("binary"))
    return flat_map_rows(
        texts, scan_document, f"doc_id long, n_words long, spans {_SPANS_SCHEMA}"
    )


def _chain_matches(matches: list[_Match], max_gap: int) -> list[tuple[int, int, int]]:
    """Return (covered word count, start, end) for the best chain ending at each match."""
    chains = []
    for index, match in enumerate(matches):
        start = match.end - match.length
        best = match.length, start
        for prev_index in range(index - 1, -1, -1):
            prev_match = matches[prev_index]
            if prev_match.end < start - max_gap:
                break
            advance = min(
                match.end - prev_match.end, match.template_end - prev_match.template_end
            )
            n_added = min(match.length, advance)
            if n_added > 0:
                best = max(
                    best, (chains[prev_index][0] + n_added, chains[prev_index][1])
                )
        chains.append((*best, match.end))
    return chains
