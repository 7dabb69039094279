"""Parse possibly malformed HTML into a tree of block elements, with text runs as the leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level tags, grouped by semantic role. Leaves have the kind "text".
KINDS = {
    "text": "",
    "page": "",
    "article": "article",
    "main": "main",
    "section": "section",
    "division": "div center details fieldset hgroup",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 legend summary",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot",
    "row": "tr",
    "cell": "td th caption",
    "quotation": "blockquote pre",
    "figure": "figure figcaption",
    "menu": "nav menu",
    "header": "header",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form",
}
# Prefix patterns for the words in an element's class, id or role, grouped by the purpose they suggest.
HINTS = {
    "content": "article|body|content|entry|main|post|prose|story|text",
    "menu": r"breadcrumb|crumb|menu|nav|pager|pagination|skip|toolbar|topnav|toc\b",
    "header": "banner|brand|hdr|head(?!line|ing)|logo|masthead|topbar",
    "footer": "colophon|contentinfo|copyright|foot|ftr|legal",
    "sidebar": "aside|complementary|rail|side|widget",
    "notice": "alert|consent|cookie|dialog|disclaimer|gdpr|modal|notice|notification|overlay|paywall|popup",
    "advert": r"ads?\b|adbox|adsbygoogle|adslot|adv\b|advert|promo|sponsor",
    "form": r"form\b|login|newsletter|search|signup|subscri",
    "comment": r"comments?\b|commentlist|cmt|discussion|feedback|reaction|replies|reply|respon[ds]e?s?\b|thread",
    "related": r"more\b|popular|recommend|related|share|sharing|social|tags\b|teaser|trending",
    "byline": r"author|byline|date\b|meta\b",
}

_KIND_BY_TAG = {
    tag: index for index, tags in enumerate(KINDS.values()) for tag in tags.split()
}
_HINT_PATTERN = re.compile(
    r"\b(?:" + "|".join(f"({prefixes})" for prefixes in reversed(HINTS.values())) + ")"
)
_WORD_BREAKS = re.compile(r"[_\d]|(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NON_NESTING_TAGS = set(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_FORM_CONTROL_TAGS = set("button input select textarea".split())
_HIDDEN_TAGS = _FORM_CONTROL_TAGS | set(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
# The open blocks that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(_HEADING_TAGS | {"p"}, _HEADING_TAGS),
}


@dataclass(slots=True)
class Node:
    """A page tree node. ``hints`` is a bitmask over :data:`HINTS`, and ``style`` identifies its tag and class."""

    parent: int
    depth: int
    kind: int
    hints: int = 0
    style: int = 0
    text: str = ""
    linked_chars: int = 0
    controls: int = 0


class _OpenElement(NamedTuple):
    tag: str
    node: int
    block_tag: str
    hints: int
    linked: bool
    unseen: bool


def _hint_bitmask(attributes: dict[str, str | None]) -> int:
    attribute_text = " ".join(
        filter(
            None, map(attributes.get, ("class", "id", "role", "itemprop", "aria-label"))
        )
    )
    matches = (
        _HINT_PATTERN.finditer(_WORD_BREAKS.sub(" ", attribute_text).lower())
        if attribute_text
        else ()
    )
    return sum({1 << len(HINTS) - match.lastindex for match in matches})


class PageTree(HTMLParser):
    """A parsed page's ``title`` and ``nodes`` in document order, omitting what a browser wouldn't render as text."""

    def __init__(self, html: str):
        super().__init__()
        self.title = ""
        self.nodes = [Node(0, 0, list(KINDS).index("page"))]
        self._open = [_OpenElement("", 0, "", 0, False, False)]
        self._open_tags = Counter()
        self._styles: dict[tuple, int] = {}
        self._run: list[tuple[str, _OpenElement]] = []
        self.feed(html.removeprefix("\ufeff"))
        # Don't emit a tag or comment truncated by the end of the input as text.
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.close()
        self._end_run()

    def _end_run(self) -> None:
        if self._run and (
            text := " ".join("".join([data for data, _ in self._run]).split())
        ):
            parent = self._run[0][1].node
            hints = -1
            linked_chars = 0
            for data, element in self._run:
                if data.strip():
                    hints = hints & element.hints
                    linked_chars = linked_chars + element.linked * len(data.strip())
            self.nodes.append(
                Node(
                    parent,
                    self.nodes[parent].depth + 1,
                    0,
                    hints,
                    0,
                    text,
                    min(linked_chars, len(text)),
                )
            )
        self._run = []

    def _close(self, tag: str) -> None:
        while True:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.node != self._open[-1].node:
                self._end_run()
            if closed.tag == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _KIND_BY_TAG or "-" in tag
        while is_block and not self._open[-1].unseen:
            if (
                block := self._open[-1].block_tag
            ) != "p" and block not in _IMPLIED_END_TAGS.get(tag, ()):
                break
            self._close(block)
        if tag == "a" == self._open[-1].tag:
            self._close(tag)
        _, node, block_tag, hints, in_link, is_hidden = self._open[-1]
        self.nodes[node].controls += tag in _FORM_CONTROL_TAGS
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr" and not is_hidden:
            self._end_run()
        if tag in _NON_NESTING_TAGS:
            return
        attributes = dict(attrs)
        is_hidden = (
            is_hidden
            or tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        )
        own_hints = _hint_bitmask(attributes) if attributes else 0
        if is_block and not is_hidden:
            self._end_run()
            style = self._styles.setdefault(
                (tag, attributes.get("class")), len(self._styles) + 1
            )
            kind = _KIND_BY_TAG.get(tag, _KIND_BY_TAG["div"])
            self.nodes.append(
                Node(node, self.nodes[node].depth + 1, kind, own_hints, style)
            )
            node = len(self.nodes) - 1
            block_tag = tag
            hints = 0
            own_hints = 0
        self._open.append(
            _OpenElement(
                tag,
                node,
                block_tag,
                hints | own_hints,
                in_link or "href" in attributes,
                is_hidden,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        if tag in _KIND_BY_TAG or "-" in tag or tag == "a" or self._open[-1].unseen:
            self._close(tag)
            return
        # Other inline elements can't close a block that was opened inside them.
        for element in reversed(self._open):
            if element.tag == tag:
                self._close(tag)
            if element.tag in (tag, element.block_tag):
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._run.append((data, element))
        elif element.tag == "title" and not self.title:
            self.title = " ".join(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The standard parser may raise an error on it."""
        return self.parse_bogus_comment(i)
