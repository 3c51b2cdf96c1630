"""Document quality scoring by weak supervision, using only built-in Spark functions.

Each rule is a labelling function that votes for or against a text, or abstains; no single rule
decides. Rule accuracies are estimated without labels from the rules' agreement, using
expectation-maximisation (Dawid and Skene, 1979). A text's score is its posterior probability of
being good.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    col,
    concat_ws,
    count_distinct,
    exp,
    expr,
    flatten,
    get,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillworks.functions.columns import bind_once
from tillworks.llm.corpus import WORD_PATTERN, null_to_empty, split_words
from tillworks.operators.joins import with_join_hint
from tillworks.scratch import materialize_as_parquet

AGAINST, ABSTAIN, FOR = 0, 1, 2
BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for with as was on be
    der die das und zu den von mit ist des nicht ein eine
    le la les de et un une du en que est pour dans
    el los las y del se por con para una
""".split()

# Priors shared by all rules: the probabilities of the three votes on good and on bad texts. The
# prior's weight is a fixed fraction of the corpus, so the two classes keep their meaning at any
# corpus size, even if there are no bad texts.
_PRIOR_VOTE_PROBS_GOOD = (0.02, 0.10, 0.88)
_PRIOR_VOTE_PROBS_BAD = (0.40, 0.20, 0.40)
_PRIOR_GOOD_FRACTION = 0.8
_PRIOR_CORPUS_FRACTION = 0.01
_PRIOR_PSEUDOCOUNT = 10


@dataclass(frozen=True)
class QualityRule:
    """Votes for a text if its `measure` is `good` or better, and against it if `bad` or worse.

    `measure` is an SQL expression over the columns of `compute_text_measures`. The rule abstains
    when the measure is between the two thresholds or is null.
    """

    name: str
    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        severity = (expr(self.measure) - self.good) / (self.bad - self.good)
        return when(severity <= 0, FOR).when(severity >= 1, AGAINST).otherwise(ABSTAIN)


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", good=0.02, bad=0.1),
    QualityRule(
        "non_letters", "try_divide(n_non_letters, word_chars)", good=0.08, bad=0.25
    ),
    QualityRule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        good=0.05,
        bad=0.2,
    ),
    QualityRule("capitals", "try_divide(n_capital_runs, n_words)", good=0.05, bad=0.3),
    QualityRule(
        "exclamations", "try_divide(n_exclamations, n_words)", good=0.02, bad=0.2
    ),
    QualityRule(
        "word_length", "abs(try_divide(word_chars, n_words) - 5.2)", good=1.2, bad=2.2
    ),
    QualityRule("function_words", "n_function_words", good=3, bad=0),
    QualityRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", good=0.1, bad=0.5
    ),
    QualityRule(
        "repeated_phrases", "try_divide(n_repeat_words, n_words)", good=0.15, bad=0.5
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good texts, and each rule's vote probabilities on good and on bad texts."""

    good_share: float
    if_good: Sequence[Sequence[float]]
    if_bad: Sequence[Sequence[float]]

    def accuracies(self) -> list[float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        class_priors = self.good_share, 1 - self.good_share
        return [
            (class_priors[0] * good[FOR] + class_priors[1] * bad[AGAINST])
            / (1 - class_priors[0] * good[ABSTAIN] - class_priors[1] * bad[ABSTAIN])
            for good, bad in zip(self.if_good, self.if_bad)
        ]

    def probability(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a text with these votes is good."""
        log_likelihood_ratio = sum(
            weights[vote] for weights, vote in zip(self._weights(), votes)
        )
        return 1 / (1 + math.exp(-self._prior_log_odds() - log_likelihood_ratio))

    def probability_column(self, votes: Column) -> Column:
        """Compute `probability` for a column of vote arrays."""
        log_likelihood_ratio = sum(
            lit(weights)[votes[i]] for i, weights in enumerate(self._weights())
        )
        return 1 / (1 + exp(-lit(self._prior_log_odds()) - log_likelihood_ratio))

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _weights(self) -> list[list[float]]:
        return [
            [math.log(good / bad) for good, bad in zip(*vote_probs)]
            for vote_probs in zip(self.if_good, self.if_bad)
        ]


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `BASE_MEASURES`, `base_failed`, `kept`, `quality` and `votes` for each row.

    `base_failed` is true if a text has under 50 words (including null and empty texts) or over half
    of its words are in repeated trigrams. Any other text is `kept` if its `quality`, the posterior
    probability, is at least `min_probability`. Rule accuracies are estimated from all distinct
    texts with words, so duplicates do not bias them. Texts are read once and never shuffled.
    """
    return _apply_quality_rules(docs, rules, min_probability).drop("digest")


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the input rows that `score_quality` marks as `kept`, unchanged."""
    rejected = (
        _apply_quality_rules(docs, rules, min_probability)
        .filter("NOT kept")
        .select("doc_id", "digest")
    )
    rejected = with_join_hint(rejected)
    join_condition = docs["doc_id"].eqNullSafe(rejected["doc_id"]) & (
        _hash_text(docs) == rejected["digest"]
    )
    return docs.join(rejected, join_condition, "left_anti")


def compute_text_measures(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, a `digest` of the text, and the counts used by the quality rules."""
    texts = docs.select(
        "doc_id",
        _hash_text(docs).alias("digest"),
        null_to_empty("text").alias("text"),
        split_words("text").alias("words"),
        F.filter(
            split(null_to_empty("text"), "\n"), lambda x: x.rlike(WORD_PATTERN)
        ).alias("lines"),
    ).withColumn("keys", _trigram_keys(col("words")))

    def count_matching_chars(pattern: str) -> Column:
        return length("text") - length(regexp_replace("text", pattern, ""))

    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": count_matching_chars("[#*$%&|<>]+"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_trigram_words(col("words"), col("keys")),
        "n_lines": size("lines"),
        "n_non_letters": count_matching_chars(r"[^a-z\s\p{L}\p{M}]+"),
        "n_letterless_words": regexp_count("text", lit(r"\s[^a-z\s\p{L}]++(?!\S)")),
        "n_capital_runs": regexp_count("text", lit(r"\p{Lu}\p{Lu}+")),
        "n_exclamations": octet_length("text")
        - octet_length(replace("text", lit("!"))),
        "n_function_words": size(array_intersect("words", lit(FUNCTION_WORDS))),
    }
    measures = (count.cast("long").alias(name) for name, count in counts.items())
    return texts.select("doc_id", "digest", *measures)


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int, iterations: int = 50
) -> LabelModel:
    """Fit a label model by expectation-maximisation from the number of texts per vote pattern."""
    model = LabelModel(
        _PRIOR_GOOD_FRACTION,
        [_PRIOR_VOTE_PROBS_GOOD] * n_rules,
        [_PRIOR_VOTE_PROBS_BAD] * n_rules,
    )
    total = sum(pattern_counts.values())
    prior_weight = _PRIOR_PSEUDOCOUNT + _PRIOR_CORPUS_FRACTION * total

    def estimate_vote_probs(
        counts: dict[tuple, float], prior: Sequence[float]
    ) -> list[list[float]]:
        tallies = [[prior_weight * prob for prob in prior] for _ in range(n_rules)]
        for votes, count in counts.items():
            for tally, vote in zip(tallies, votes):
                tally[vote] += count
        return [[count / sum(tally) for count in tally] for tally in tallies]

    for _ in range(iterations):
        good_counts = {
            votes: pattern_counts[votes] * model.probability(votes)
            for votes in sorted(pattern_counts)
        }
        bad_counts = {
            votes: pattern_counts[votes] - count for votes, count in good_counts.items()
        }
        model = LabelModel(
            (sum(good_counts.values()) + prior_weight * _PRIOR_GOOD_FRACTION)
            / (total + prior_weight),
            estimate_vote_probs(good_counts, _PRIOR_VOTE_PROBS_GOOD),
            estimate_vote_probs(bad_counts, _PRIOR_VOTE_PROBS_BAD),
        )
    return model


def _apply_quality_rules(
    docs: DataFrame, rules: Sequence[QualityRule], min_probability: float
) -> DataFrame:
    votes = array(*(rule.vote() for rule in rules))
    with_votes = materialize_as_parquet(compute_text_measures(docs)).withColumn(
        "votes", votes
    )
    # At most 3 ** len(rules) rows are collected to the driver.
    pattern_counts = (
        with_votes.filter("n_words > 0").groupBy("votes").agg(count_distinct("digest"))
    )
    model = fit_label_model(
        {tuple(votes): n for votes, n in pattern_counts.collect()}, len(rules)
    )

    quality = model.probability_column(col("votes"))
    base_failed = (col("n_words") < MIN_WORDS) | (
        2 * col("n_repeat_words") > col("n_words")
    )
    return with_votes.select(
        "doc_id",
        *BASE_MEASURES,
        base_failed.alias("base_failed"),
        (~base_failed & (quality >= min_probability)).alias("kept"),
        quality.alias("quality"),
        "votes",
        "digest",
    )


def _hash_text(docs: DataFrame) -> Column:
    return xxhash64(docs["text"])


def _trigram_keys(words: Column) -> Column:
    """Return sorted longs packing each trigram's hash (high 32 bits) and position (low 32 bits)."""

    def pack_key(word: Column, start: Column) -> Column:
        trigram_hash = F.hash(word, get(words, start + 1), get(words, start + 2))
        return shiftleft(trigram_hash.cast("long"), 32).bitwiseOR(start)

    return sort_array(transform(words, pack_key))


def _count_repeated_trigram_words(words: Column, keys: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Only the few trigrams whose `keys` have matching hashes are compared as strings.
    """

    def trigram_from_key(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        phrase = concat_ws(" ", *(get(words, start + offset) for offset in range(3)))
        return struct(phrase.alias("phrase"), start.alias("start"))

    candidate_keys = array_distinct(
        _adjacent_duplicates(keys, lambda key: shiftright(key, 32))
    )
    trigrams = sort_array(transform(candidate_keys, trigram_from_key))
    starts = bind_once(
        trigrams, lambda arr: _adjacent_duplicates(arr, lambda x: x["phrase"])
    )["start"]
    positions = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return size(array_distinct(positions))


def _adjacent_duplicates(
    sorted_array: Column, key_func: Callable[[Column], Column]
) -> Column:
    """Return both elements of every adjacent pair with equal keys according to `key_func`."""

    def pair_if_equal(current: Column, index: Column) -> Column:
        following = get(sorted_array, index + 1)
        return when(key_func(current) == key_func(following), array(current, following))

    return flatten(array_compact(transform(sorted_array, pair_if_equal)))
