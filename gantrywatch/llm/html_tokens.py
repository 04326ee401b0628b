"""Tokenize HTML into a balanced stream of block-level tags and text, tolerating malformed markup."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from gantrywatch.llm.html_labels import HEADINGS, UNWANTED, label_of, get_role

# Standard HTML tag names, grouped by how they affect text extraction.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
_BREAK_TAGS = frozenset("body br hr".split())
_NON_TEXT_TAGS = "audio canvas iframe noembed noframes noscript script select style svg template textarea title video".split()
_INLINE_CONTAINERS = frozenset("ins small span".split())

# Maps a start tag to (open elements it implicitly closes, scope boundaries at which the search for them stops).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Trees are traversed recursively, so very deep ones are collapsed between this many outer and inner levels.
MAX_DEPTH = 48
_INNER_LEVELS = 16

_MARKUP_RE = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.I | re.S,
)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.I) for name in _NON_TEXT_TAGS
}
# Python rejects integer strings with thousands of digits. Eight significant digits already exceed any code point.
_DECIMAL_REFERENCE_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Text(NamedTuple):
    """A text block and the approximate number of its characters that are inside links."""

    content: str
    linked: int


# A label such as 'div.story' opens an element, and None closes the innermost open one.
Token = str | Text | None


def tokenize(page: str) -> list[Token]:
    """Split a page into block-level tokens, decoding character references and collapsing whitespace.

    Inline markup, comments, scripts and styles produce no tokens, nor does inline text that is hidden or marked as an
    ad. Missing end tags are inserted and unmatched ones are ignored.
    """
    stream = _TokenStream()
    for text, is_end_tag, name, attributes in _pieces(page):
        if text:
            stream.add_text(text)
        if name == "a":
            stream.in_link = not is_end_tag and "href" in attributes.lower()
        elif name in _INLINE_CONTAINERS and is_end_tag:
            stream.close_inline()
        elif name in _INLINE_CONTAINERS and not attributes.endswith("/"):
            stream.open_inline(
                unwanted=get_role(label_of(name, attributes)) == UNWANTED
            )
        elif name in _BREAK_TAGS:
            stream.end_text()
        elif name in _BLOCK_TAGS and is_end_tag:
            stream.close(HEADINGS if name in HEADINGS else {name})
        elif name in _BLOCK_TAGS:
            stream.open(name, label_of(name, attributes) if attributes else name)
    stream.close_down_to(0)
    return stream.tokens


def _pieces(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(text, is_end_tag, name, attributes)`` for each run of raw text and the tag that follows it."""
    position = 0
    while tag_match := _MARKUP_RE.search(page, position):
        closing_slash, name, attributes = tag_match.groups("")
        name = name.lower()
        yield page[position : tag_match.start()], bool(closing_slash), name, attributes
        position = tag_match.end()
        if (
            name in _END_TAG_PATTERNS
            and not closing_slash
            and not attributes.endswith("/")
        ):
            position = _END_TAG_PATTERNS[name].search(page, position).end()
    yield page[position:], False, "", ""


class _TokenStream:
    def __init__(self):
        self.tokens: list[Token] = []
        self.in_link = False
        self._open: list[str] = []
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []
        self._linked = 0
        # Block depth at the start of a suppressed inline element and of each inline element still open inside it.
        self._muted: list[int] = []

    def open_inline(self, unwanted: bool) -> None:
        if unwanted or self._muted:
            self._muted.append(len(self._open))

    def close_inline(self) -> None:
        del self._muted[-1:]

    def add_text(self, raw_text: str) -> None:
        if self._muted:
            return
        text = html.unescape(_DECIMAL_REFERENCE_RE.sub(r"&#\1", raw_text))
        self._text.append(text)
        if self.in_link:
            self._linked += len(text.strip())

    def end_text(self) -> None:
        if self._text:
            if content := " ".join("".join(self._text).split()):
                self.tokens.append(Text(content, min(self._linked, len(content))))
            self._text, self._linked = [], 0

    def open(self, name: str, label: str) -> None:
        self.end_text()
        if (
            self._open
            and (self._open[-1] == "p" or self._open[-1] in HEADINGS)
            and name != "button"
        ):
            self.close_down_to(len(self._open) - 1)
        if name in _IMPLIED_END_TAGS:
            self.close(*_IMPLIED_END_TAGS[name])
        self.tokens.append(label)
        self._depths[name].append(len(self._open))
        self._open.append(name)

    def close(
        self, names: set[str] | frozenset[str], scope_boundaries: set[str] = frozenset()
    ) -> None:
        self.end_text()
        if (depth := self._innermost(names)) > self._innermost(scope_boundaries):
            self.close_down_to(depth)

    def _innermost(self, names: set[str] | frozenset[str]) -> int:
        return max(
            (depths[-1] for name in names if (depths := self._depths[name])), default=-1
        )

    def close_down_to(self, depth: int) -> None:
        self.end_text()
        while len(self._open) > depth:
            self._depths[self._open.pop()].pop()
            self.tokens.append(None)
        while self._muted and self._muted[-1] > depth:
            self._muted.pop()
        self.in_link = False
