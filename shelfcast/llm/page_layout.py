"""Classify each line of text on a page using only that page's HTML markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from itertools import dropwhile
from typing import NamedTuple

from shelfcast.llm.html_parsing import Element, Page

# Zones: article content, boilerplate (menus, adverts, etc.) and unclassified.
ARTICLE, FURNITURE, UNMARKED = "a", "f", "u"

# Weaker element labels: the main content area, and suspected boilerplate based on a name alone.
_MAIN, _SUSPECT = "m", "s"

_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header label menu nav".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search toolbar".split()
)
# Words commonly found in the class or id of boilerplate elements.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts aside banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies copyright disclaimer disqus footer gdpr header legal "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar trending widget".split()
)
# Class names with these prefixes describe a state or topic rather than a page region.
_MODIFIER_PREFIXES = ("has-", "no-", "with-", "is-", "tag-", "category-")
_ARTICLE_NAME = re.compile(r"(article|post|entry|story)([-_]*(body|content|text))?")
_MAIN_NAME = re.compile(r"main|content|(main|page)[-_]*content")

# These tags group lines within a text column and do not count as separate containers.
_GROUPING_TAGS = frozenset(
    "blockquote dd dl figure li ol table tbody tfoot thead tr ul".split()
)
_MAX_PATH_LENGTH = 400

# Longer than a typical headline, byline and summary combined.
_MIN_BODY_TEXT_CHARS = 400


class Line(NamedTuple):
    """A line of visible text and its zone.

    ``box`` is the index of the element containing the line's block, and ``path`` is that
    container's DOM path of tags and classes.
    """

    text: str
    zone: str
    is_headline: bool = False
    box: int = 0
    path: str = ""


def extract_layout(html: str) -> list[Line]:
    """Return the visible lines of a page in document order, each labelled with its zone."""
    page = Page(html)
    elements = page.elements
    zones = _assign_zones(page)
    in_link = [False]
    for element in elements[1:]:
        in_link.append(in_link[element.parent] or "href" in element.attributes)
    raw_lines = []
    for text, fragments in page.lines(zones.__getitem__):
        n_link_chars = sum(
            len(fragment.strip()) for element, fragment in fragments if in_link[element]
        )
        raw_lines.append((text, fragments[0][0], n_link_chars / len(text)))

    # An article with high link density on every line is a teaser for another page.
    article_densities = [
        link_density
        for _, element, link_density in raw_lines
        if zones[element] == ARTICLE
    ]
    has_article = ARTICLE in zones and min(article_densities, default=0) <= 0.5
    has_main = any(zones[element] == _MAIN for _, element, _ in raw_lines)
    containers = [] if has_article else _resolve_containers(elements)
    zone_tags = [
        (zones[element], elements[elements[element].block].name)
        for _, element, _ in raw_lines
    ]
    lacks_headline = (ARTICLE, "h1") not in zone_tags
    lines = []
    for text, element, link_density in raw_lines:
        zone = zones[element]
        block = elements[elements[element].block]
        is_headline = block.name == "h1"
        if has_article:
            is_content = zone == ARTICLE and not (
                block.name == "li" and link_density > 0.9
            )
        else:
            is_content = link_density <= 0.5 and not (has_main and zone == UNMARKED)
        if zone == FURNITURE or not (
            is_content or is_headline and lacks_headline and not link_density
        ):
            lines.append(Line(text, FURNITURE))
        elif has_article:
            lines.append(Line(text, ARTICLE if is_content else UNMARKED, is_headline))
        else:
            lines.append(Line(text, UNMARKED, is_headline, *containers[block.parent]))
    return lines


def select_main_column(lines: Sequence[Line]) -> list[Line]:
    """Keep the unmarked lines under the article's DOM path or in a headline's container.

    The article is the body text in the headline's container. If there is none, fall back to the
    container with the most text plus the first body text after the headline. This excludes sidebars
    and comments that vary between pages and have no recognisable class or id.
    """
    char_counts: Counter[tuple[int, str]] = Counter()
    for line in lines:
        char_counts[line.box, line.path] += len(line.text)
    headline_containers = {line.box for line in lines if line.is_headline}
    lines_from_headline = dropwhile(lambda line: not line.is_headline, lines)
    first_body_line = next(
        (
            x
            for x in lines_from_headline
            if char_counts[x.box, x.path] >= _MIN_BODY_TEXT_CHARS
        ),
        None,
    )
    paths = [first_body_line.path] if first_body_line else []
    if not first_body_line or first_body_line.box not in headline_containers:
        paths += (path for (_, path), _ in char_counts.most_common(1))
    return [
        line
        for line in lines
        if line.path.startswith(tuple(paths)) or line.box in headline_containers
    ]


def _assign_zones(page: Page) -> list[str]:
    """Return each element's zone: its own label, unless the parent's zone takes precedence."""
    elements = page.elements
    n_chars = [0] * len(elements)
    has_headline = [element.name == "h1" for element in elements]
    for _, element, text in page.runs:
        n_chars[element] += len(text)
    labels = [_classify_element(element) for element in elements]
    has_content = [element.name == "main" for element in elements]
    has_article = [label == ARTICLE for label in labels]
    for idx in range(len(elements) - 1, 0, -1):
        parent = elements[idx].parent
        n_chars[parent] += n_chars[idx]
        has_headline[parent] |= has_headline[idx]
        has_article[parent] |= has_article[idx]
        is_content = labels[idx] == ARTICLE and has_headline[idx]
        has_content[parent] |= is_content or has_content[idx]
    has_article_headline = any(
        e.name == "article" and has_h1 for e, has_h1 in zip(elements, has_headline)
    )

    zones = [UNMARKED]
    for idx, element in enumerate(elements[1:], start=1):
        label, parent_zone = labels[idx], zones[element.parent]
        if (
            has_headline[idx]
            and parent_zone in (ARTICLE, _MAIN)
            and element.name == "header"
        ):
            label = None
        elif label == _SUSPECT:
            # Regardless of its name, treat an element as a content wrapper if it contains the
            # article's headline, or nearly all the text of a page without a headline.
            text_share = n_chars[idx] / max(n_chars[0], 1)
            if has_headline[0]:
                is_wrapper = has_headline[idx] and (
                    parent_zone in (ARTICLE, _MAIN) or text_share > 0.5
                )
            else:
                has_most_text = (
                    text_share > 0.9 and n_chars[idx] >= _MIN_BODY_TEXT_CHARS
                )
                is_wrapper = has_most_text and has_article[idx] == has_article[0]
            label = None if is_wrapper or has_content[idx] else FURNITURE
        elif (
            element.name == "article" and has_article_headline and not has_headline[idx]
        ):
            label = FURNITURE
        parent_overrides = (
            parent_zone == FURNITURE or parent_zone == ARTICLE and label == _MAIN
        )
        zones.append(parent_zone if parent_overrides or label is None else label)
    return zones


def _classify_element(element: Element) -> str | None:
    get_attr = element.attributes.get
    names = f"{get_attr('class', '')} {get_attr('id', '')} {get_attr('itemprop', '')}"
    return _classify_by_names(element.name, get_attr("role", ""), names)


@lru_cache(maxsize=10_000)
def _classify_by_names(tag: str, role: str, names: str) -> str | None:
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        return FURNITURE
    if tag == "main" or role == "main":
        return _MAIN
    if tag in ("html", "body"):
        return None
    hyphenated = re.sub("(?<=[a-z])(?=[A-Z])", "-", names).lower()
    region_names = [
        name for name in hyphenated.split() if not name.startswith(_MODIFIER_PREFIXES)
    ]
    if tag == "form" or _BOILERPLATE_WORDS.intersection(
        re.split("[-_ ]", " ".join(region_names))
    ):
        return _SUSPECT
    if (
        tag == "article"
        or role == "article"
        or any(map(_ARTICLE_NAME.fullmatch, region_names))
    ):
        return ARTICLE
    return _MAIN if any(map(_MAIN_NAME.fullmatch, region_names)) else None


def _resolve_containers(elements: Sequence[Element]) -> list[tuple[int, str]]:
    """Return the container index and DOM path for each element's blocks, truncating long paths."""
    containers = [(0, "")]
    for idx, element in enumerate(elements[1:], start=1):
        parent_container = containers[element.parent]
        path = f"{parent_container[1]}{element.name}.{element.attributes.get('class', '')}/"
        containers.append(
            parent_container
            if element.name in _GROUPING_TAGS
            else (idx, path[:_MAX_PATH_LENGTH])
        )
    return containers
