"""Parse HTML into a simplified DOM tree of block elements with text nodes as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"
UNMARKED = "unmarked"
FURNITURE = "furniture"
CONTENT = "content"
ARTICLE = "article"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML tags, grouped by how they affect text extraction.
_BLOCK_TAGS = HEADINGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
_IGNORED_TAGS = set(
    "b big body code em font head html i s small strong sub sup tt u".split()
)
# Open elements that each start tag implicitly closes, innermost first, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
}

# Tags and class, id and role keywords that identify boilerplate or main content.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav search".split())
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright foot footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_CONTENT_WORDS = set("article content entry main post story".split())
# Names with these prefixes (e.g. "has-sidebar") describe a feature or category, not a role.
_QUALIFIERS = set("category has no tag with without".split())

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_UNFINISHED_MARKUP = re.compile(r"<[a-zA-Z/!?]")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """An element or text node. Character counts include all descendants."""

    tag: str
    parent: int
    depth: int
    mark: str = UNMARKED
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    has_title: bool = False
    has_main: bool = False


def parse_blocks(html: str | None) -> list[Node]:
    """Parse HTML into nodes in document order, root first. Accepts malformed or null input."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_REFERENCE.sub("�", html or ""))
    builder.close()
    nodes = builder.nodes
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.has_title |= node.has_title or node.tag == "h1"
        parent.has_main |= node.has_main or node.tag == "main"
    return nodes


def _attribute_tokens(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Tokenize class, id, role and itemprop. Skip heading ids, which just repeat the text."""
    keys = (
        ("class", "role", "itemprop")
        if tag in HEADINGS
        else ("class", "id", "role", "itemprop")
    )
    tokens = set()
    for name in " ".join(attributes.get(key) or "" for key in keys).split():
        parts = [part.lower() for part in _NAME_PART.findall(name)]
        if parts and parts[0] not in _QUALIFIERS:
            tokens.update(parts)
    return tokens - {"header"} if tag in HEADINGS else tokens


def _classify_element(tag: str, attributes: dict[str, str | None]) -> str:
    tokens = _attribute_tokens(tag, attributes) if attributes else set()
    if tag in _BOILERPLATE_TAGS or tokens & _BOILERPLATE_WORDS:
        return FURNITURE
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        return ARTICLE
    return CONTENT if tag == "main" or tokens & _CONTENT_WORDS else UNMARKED


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


class _OpenElement(NamedTuple):
    """An unclosed element on the parser stack, with the index of the block containing its text."""

    tag: str
    block: int
    unseen: bool
    linked: bool


class _TreeBuilder(HTMLParser):
    """HTML parser that builds the node list and handles omitted end tags."""

    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", -1, 0)]
        self._open = [_OpenElement("body", 0, False, False)]
        self._open_tags: Counter = Counter()
        self._run: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag, attrs):
        if tag in _IGNORED_TAGS:
            return
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._open[-1].unseen:
                self._end_run()
            return
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            for end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self.nodes[self._open[-1].block].tag == end_tag:
                    self.handle_endtag(end_tag)
        elif tag == self._open[-1].tag and tag in ("a", "p", *_IMPLIED_END_TAGS):
            self.handle_endtag(tag)

        parent, attributes = self._open[-1], dict(attrs)
        hidden = parent.unseen or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        block, in_link = parent.block, parent.linked
        if tag not in _BLOCK_TAGS:
            in_link = (
                in_link or tag == "a" or _classify_element(tag, attributes) == FURNITURE
            )
        elif not hidden:
            self._end_run()
            self.nodes.append(
                Node(
                    tag,
                    block,
                    self.nodes[block].depth + 1,
                    _classify_element(tag, attributes),
                )
            )
            block = len(self.nodes) - 1
        self._open.append(_OpenElement(tag, block, hidden, in_link))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        while self._open_tags[tag]:
            element = self._open[-1]
            if element.block != self._open[-2].block:
                self._end_run()
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data):
        element = self._open[-1]
        if not element.unseen:
            self._run.append(data)
            if element.linked:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i, report=1):
        # Treat marked sections as comments, as browsers do. HTMLParser raises on unknown ones.
        return self.parse_bogus_comment(i, report)

    def close(self):
        # Discard a truncated trailing tag or comment so it is not emitted as text.
        if _UNFINISHED_MARKUP.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_run()

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            block = self._open[-1].block
            depth = self.nodes[block].depth + 1
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(TEXT, block, depth, UNMARKED, text, len(text), link_chars)
            )
        self._run, self._link_chars = [], 0
