"""Parse HTML, including malformed markup, into a list of elements and their text runs."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import groupby
from typing import NamedTuple

# No alternative can fail once its prefix has matched, so no input causes backtracking.
_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_FLAGS = re.DOTALL | re.IGNORECASE | re.ASCII
_MARKUP = re.compile(
    r"<(!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|iframe)(?![^\s/>]){_ATTRIBUTES}>?.*?(?:</\2\s*>|\Z)"
    rf"|/?[a-z][^\s/>]*(?:>|{_ATTRIBUTES}>?)"
    r"|[!?/][^>]*>?)",
    _FLAGS,
)
_TAG = re.compile(rf"(/?)([a-z][^\s/>]*)({_ATTRIBUTES})", _FLAGS)
_TITLE = re.compile(rf"title{_ATTRIBUTES}>?(.*?)(?:</title\s*>|\Z)", _FLAGS)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Standard HTML element names, grouped by category.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i s small span strike strong tt u".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas datalist noscript object select svg template video".split()
)

# Maps elements with optional end tags to (tags they implicitly close, scope boundary tags).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Most tags repeat verbatim, so each worker caches the parse results for short ones.
_TAG_CACHE_SIZE = 4096
_MAX_CACHED_TAG_LENGTH = 200


class _Tag(NamedTuple):
    """The context-independent properties of a parsed tag."""

    name: str
    is_end: bool
    is_block: bool
    attributes: dict[str, str]
    is_hidden: bool
    stays_open: bool


@dataclass(slots=True)
class Element:
    """An HTML element. ``parent`` and ``block`` (the nearest block-level element) are indices.

    Do not mutate ``attributes``: elements with identical start tags may share the same dict.
    """

    name: str
    attributes: dict[str, str]
    parent: int
    block: int
    is_visible: bool


class Page:
    """A parsed page. Element 0 is the root, and a parent comes before its children.

    ``runs`` holds a (line number, element index, text) tuple for each visible text fragment.
    Scripts, styles and comments are skipped, and character references are decoded.
    """

    def __init__(self, html: str) -> None:
        self.title = ""
        self.elements = [Element("", {}, 0, 0, True)]
        self.runs: list[tuple[int, int, str]] = []
        self._line = 0
        self._open = [0]
        self._depths: dict[str, list[int]] = defaultdict(list)
        leading_text, *parts = _MARKUP.split(html)
        if leading_text:
            self._add_text(leading_text)
        for markup, raw_text_tag, text in zip(parts[::3], parts[1::3], parts[2::3]):
            if raw_text_tag:
                if not self.title and (title := _TITLE.match(markup)):
                    self.title = " ".join(_decode_entities(title[1]).split())
            elif tag := (
                _parse_tag_cached
                if len(markup) <= _MAX_CACHED_TAG_LENGTH
                else _parse_tag
            )(markup):
                self._line += tag.is_block or tag.name == "br"
                if tag.is_end:
                    self._end(tag.name)
                else:
                    self._start(tag)
            if text:
                self._add_text(text)

    def text(self) -> str:
        """Return the text of all :meth:`lines`, joined by newlines."""
        by_line = defaultdict(list)
        for line, _, text in self.runs:
            by_line[line].append(text)
        return "\n".join(
            filter(
                None,
                [
                    _normalize_whitespace("".join(fragments))
                    for fragments in by_line.values()
                ],
            )
        )

    def lines(
        self, key_fn: Callable[[int], Hashable] = lambda element: None
    ) -> Iterator[tuple[str, list[tuple[int, str]]]]:
        """Yield each non-blank line, whitespace-normalized, with its (element, text) fragments.

        If ``key_fn`` maps a line's elements to different keys, each key gets a separate line.
        """
        for _, runs in groupby(self.runs, lambda run: run[0]):
            by_key = defaultdict(list)
            for _, element, text in runs:
                by_key[key_fn(element)].append((element, text))
            for fragments in by_key.values():
                if line := _normalize_whitespace(
                    "".join([text for _, text in fragments])
                ):
                    yield line, fragments

    def _add_text(self, text: str) -> None:
        if self.elements[self._open[-1]].is_visible:
            self.runs.append((self._line, self._open[-1], _decode_entities(text)))

    def _start(self, tag: _Tag) -> None:
        name, _, is_block, attributes, is_hidden, stays_open = tag
        elements, stack = self.elements, self._open
        if (
            is_block
            and self._depths["p"]
            and elements[stack[-1]].name not in _INVISIBLE_TAGS
        ):
            self._close_from(self._depth("p"))
        if name in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[name]
            if (depth := max(map(self._depth, tags_to_close))) and depth > max(
                map(self._depth, scope_tags)
            ):
                self._close_from(depth)

        element_idx = len(elements)
        parent = elements[stack[-1]]
        block = element_idx if is_block else parent.block
        is_visible = parent.is_visible and not is_hidden
        elements.append(Element(name, attributes, stack[-1], block, is_visible))
        if stays_open:
            self._depths[name].append(len(stack))
            stack.append(element_idx)

    def _end(self, name: str) -> None:
        depths, stack = self._depths[name], self._open
        if not depths:
            return
        if depths[-1] == len(stack) - 1:
            del depths[-1], stack[-1]
        elif (
            name not in _FORMATTING_TAGS
            or self.elements[stack[-1]].block <= stack[depths[-1]]
        ):
            self._close_from(depths[-1])

    def _depth(self, name: str) -> int:
        """Return the depth of the innermost open element with this name, or 0 if there is none."""
        return self._depths[name][-1] if self._depths[name] else 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self.elements[self._open.pop()].name].pop()


def _parse_tag(markup: str) -> _Tag | None:
    """Parse the ``markup`` after a ``<``. Return ``None`` for comments and declarations."""
    if not (tag_match := _TAG.match(markup)):
        return None
    slash = tag_match[1]
    name = tag_match[2].lower()
    raw_attrs = tag_match[3]
    pairs = reversed(_ATTRIBUTE.findall(raw_attrs))
    attributes = {key.lower(): _decode_entities(a or b or c) for key, a, b, c in pairs}
    is_block = name in _BLOCK_TAGS
    is_hidden = name in _INVISIBLE_TAGS or _is_hidden(name, attributes)
    is_self_closing = (
        name in _VOID_TAGS
        or raw_attrs.endswith("/")
        and not is_block
        and name not in _FORMATTING_TAGS
    )
    return _Tag(name, bool(slash), is_block, attributes, is_hidden, not is_self_closing)


_parse_tag_cached = lru_cache(_TAG_CACHE_SIZE)(_parse_tag)


def _is_hidden(name: str, attributes: dict[str, str]) -> bool:
    """Check whether an element is hidden by its ``hidden`` attribute or inline style.

    ``html`` and ``body`` are exempt, since a whole page is only hidden until its scripts have run.
    """
    style = attributes.get("style")
    hidden = "hidden" in attributes or style and _HIDDEN_STYLE.search(style)
    return bool(hidden) and name not in ("html", "body")


def _normalize_whitespace(text: str) -> str:
    """Trim the text and collapse whitespace to single spaces.

    Most lines are already normalized and take the fast path, which relies on the space being the
    only printable whitespace character.
    """
    text = text.strip()
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text
