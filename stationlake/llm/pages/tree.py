"""Parse possibly malformed HTML into a tree of its visible content."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

from stationlake.llm.pages.tags import (
    BLOCKS,
    CELLS,
    FOREIGN,
    HEADINGS,
    IMPLIED_ENDS,
    LISTS,
    NON_RENDERED,
    RAW_TEXT,
    SCOPES,
    TABLE_FRAME,
    TABLE_PARTS,
    VOID,
)

# As in browsers, content nested beyond this depth is flattened into its ancestor.
MAX_DEPTH = 150

_MARKUP = re.compile(
    r"""<(?:
        (?P<closing>/?)(?P<tag>[A-Za-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_DECLARATION = re.compile(r"(?<![\w-])(display|visibility|white-space)\s*:\s*([\w-]+)")
_STYLE_TOKEN = re.compile(r"/\*.*?(?:\*/|\Z)|([{}])", re.DOTALL)
_HUGE_REFERENCE = re.compile(r"&#\d{20,};?")


def _parse_style(declarations: str) -> dict[str, str]:
    return dict(_DECLARATION.findall(declarations.lower()))


def _decode_entities(text: str) -> str:
    return (
        unescape(_HUGE_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


@dataclass(slots=True)
class Element:
    """An HTML element and its child nodes. Hidden nodes are never attached to a parent."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    shows_text: bool = True
    # The end tag was seen while a nested block was open, so closing is deferred until it ends.
    is_overdue: bool = False

    @property
    def is_displayed(self) -> bool:
        is_closed = self.tag == "dialog" and "open" not in self.attributes
        is_hidden = "hidden" in self.attributes or self.style.get("display") == "none"
        return not (is_closed or is_hidden or self.tag in NON_RENDERED)

    @property
    def is_for_screens(self) -> bool:
        media_types = self.attributes.get("media", "").lower().split(",")
        return any(
            media_type.strip() in ("", "all", "screen") for media_type in media_types
        )


class _TreeBuilder:
    """Builds the tree using a stack of open elements, indexed by tag to avoid linear scans."""

    def __init__(self, style_rules: dict[str, dict[str, str]]) -> None:
        self.stack = [Element("body")]
        self.has_late_rules = self._has_shown_element = False
        self._depths: dict[str, list[int]] = {}
        self._sheet = style_rules

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none."""
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> bool:
        """Close the innermost matching element and its descendants, if it is in scope."""
        depth = self._innermost(tags)
        if not depth or depth < self._innermost(boundary_tags):
            return False
        while self.stack[depth - 1].is_overdue:
            depth -= 1
        for element in self.stack[depth:]:
            self._depths[element.tag].pop()
            if not self._depths[element.tag]:
                del self._depths[element.tag]
        del self.stack[depth:]
        return True

    def _append(self, node: Element | str, is_table_part: bool = False) -> None:
        """Append a node to the current element, or to the table if it appears between cells."""
        is_misplaced = self.stack[-1].tag in TABLE_FRAME and not is_table_part
        self.stack[self._innermost(["table"]) if is_misplaced else -1].children.append(
            node
        )

    def _styled(self, tag: str, raw_attributes: str) -> Element:
        reversed_matches = reversed(_ATTRIBUTE.findall(raw_attributes))
        attributes = {name.lower(): "".join(value) for name, *value in reversed_matches}
        element = Element(tag, attributes)
        if self._sheet:
            classes = [f".{name}" for name in attributes.get("class", "").split()]
            for selector in ("", *classes, f"#{attributes.get('id')}"):
                element.style |= self._sheet.get(selector, {}) | self._sheet.get(
                    tag + selector, {}
                )
        if "style" in attributes:
            element.style |= _parse_style(attributes["style"])
        visibility_map = {"visible": True, "hidden": False, "collapse": False}
        element.shows_text = visibility_map.get(
            element.style.get("visibility"), self.stack[-1].shows_text
        )
        return element

    def add_style_sheet(self, css: str) -> None:
        """Index the current style element's unconditional screen rules by selector."""
        if "template" in self._depths or not self.stack[-1].is_for_screens:
            return
        depth, selectors, text = 0, "", ""
        for token in filter(None, _STYLE_TOKEN.split(css)):
            if token == "{":
                depth, selectors, text = depth + 1, "" if depth else text, ""
            elif token == "}":
                if style := _parse_style(text):
                    for selector in filter(
                        None, map(str.strip, re.split("[,;]", selectors))
                    ):
                        self._sheet.setdefault(selector, {}).update(style)
                        self.has_late_rules |= self._has_shown_element
                depth, selectors, text = max(depth - 1, 0), "", ""
            else:
                text += token

    def text(self, text: str) -> None:
        if text and self.stack[-1].shows_text:
            self._append(text)

    def start(self, tag: str, attributes: str = "") -> None:
        if (
            tag in ("html", "head", "body")
            or tag in TABLE_PARTS
            and "table" not in self._depths
        ):
            return
        while tag in IMPLIED_ENDS and self._close(*IMPLIED_ENDS[tag]):
            pass
        if tag in BLOCKS:
            self._close(["p"], SCOPES)
        if tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self._close(HEADINGS, ())
        if tag == "table" and self.stack[-1].tag in TABLE_FRAME:
            self._close(["table"], ())
        if tag in CELLS and self._innermost(["tr"]) < self._innermost(["table"]):
            self.start("tr")

        element = self._styled(tag, attributes)
        if element.is_displayed and len(self.stack) < MAX_DEPTH:
            self._append(element, tag in TABLE_PARTS)
        elif element.is_displayed:
            element.children = self.stack[-1].children
            if tag in BLOCKS or tag in TABLE_PARTS or tag == "br":
                element.children.append(Element("div"))
        is_self_closing = attributes.endswith("/") and (
            tag in FOREIGN or self._innermost(FOREIGN)
        )
        if tag not in VOID and not is_self_closing:
            self._has_shown_element |= tag not in NON_RENDERED
            self._depths.setdefault(tag, []).append(len(self.stack))
            self.stack.append(element)

    def end(self, tag: str) -> None:
        if tag == self.stack[-1].tag:
            self._close([tag], ())
        elif tag in ("br", "p"):
            if not self._close([tag], SCOPES):
                self._append(Element(tag))
        elif tag in HEADINGS:
            self._close(HEADINGS, SCOPES)
        elif tag == "table" or tag in TABLE_PARTS:
            self._close([tag], ["table", "template"])
        elif tag in BLOCKS or tag in SCOPES:
            self._close([tag], SCOPES | LISTS if tag == "li" else SCOPES)
        elif (depth := self._innermost([tag])) > self._innermost(SCOPES):
            if not self._close([tag], BLOCKS):
                self.stack[depth].is_overdue = True


def _feed(builder: _TreeBuilder, html: str, with_style_sheets: bool) -> _TreeBuilder:
    pos = 0
    while markup := _MARKUP.search(html, pos):
        builder.text(_decode_entities(html[pos : markup.start()]))
        tag = (markup["tag"] or "").lower()
        pos = markup.end()
        if markup["closing"]:
            builder.end(tag)
        elif tag:
            builder.start(tag, markup["attributes"])
            if tag in RAW_TEXT and builder.stack[-1].tag == tag:
                end = (
                    re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE)
                    .search(html, pos)
                    .start()
                )
                content, pos = html[pos:end], end
                if tag == "style" and with_style_sheets:
                    builder.add_style_sheet(content)
                builder.text(
                    _decode_entities(content) if tag == "textarea" else content
                )
    builder.text(_decode_entities(html[pos:]))
    return builder


def build_tree(html: str) -> Element:
    """Parse HTML into a tree of visible elements, inferring omitted optional tags.

    If style rules appear after some content, the page is parsed again with the full set of rules.
    """
    html = (
        re.sub(r"\r\n?", "\n", html)
        .replace("\0", "")
        .removeprefix("\N{BYTE ORDER MARK}")
    )
    style_rules: dict[str, dict[str, str]] = {}
    builder = _feed(_TreeBuilder(style_rules), html, with_style_sheets=True)
    if builder.has_late_rules:
        builder = _feed(_TreeBuilder(style_rules), html, with_style_sheets=False)
    return builder.stack[0]
