"""Parse HTML into text lines, each classified into a zone by its enclosing markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from html import unescape

# Zones: no semantic markup, main content region, prose within an article, and boilerplate.
UNMARKED, MAIN, PROSE, FURNITURE = range(4)
_ARTICLE = 4

# Standard HTML element names, grouped by how the parser treats them.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LAYOUT_TAGS = frozenset("article div form section table td".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())

# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter "
    "notice pagination popup promo related share sidebar social sponsor sponsored".split()
)
_MODIFIER_KEYWORDS = frozenset("category has no tag with".split())

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Eight digits already exceed the Unicode range, and thousands of digits would make ``int`` raise.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{8})[0-9]*")


def extract_text_lines(html: str) -> list[tuple[int, str]]:
    """Return the zone and text of every block in page order, excluding scripts, styles and title.

    Character references are decoded, whitespace is collapsed, and empty blocks are dropped.
    Malformed markup never raises: unclosed elements end with their parent, and unmatched end tags
    are ignored.

    Some sites wrap the whole page in a form, or in a class such as ``sidebar-left``. If no marked
    lines remain, the page is reparsed without treating the layout elements around the first article
    with an ``<h1>`` as boilerplate.
    """
    lines, wrapper_indices = _parse(html, ())
    if wrapper_indices and all(zone == UNMARKED for zone, _ in lines):
        lines, _ = _parse(html, wrapper_indices)
    return lines


def _parse(
    html: str, exempt_indices: Container[int]
) -> tuple[list[tuple[int, str]], set[int] | None]:
    """Return the lines, and the indices of the layout tags around an ``<h1>`` dropped as boilerplate.

    Tags at ``exempt_indices`` do not start a boilerplate zone.
    """
    lines: list[tuple[int, str]] = []
    fragments: list[str] = []
    open_elements = [("", UNMARKED, -1)]
    open_counts = Counter()
    wrapper_indices = None

    def flush_line() -> None:
        if text := " ".join("".join(fragments).split()):
            lines.append((MAIN if line_zone == _ARTICLE else line_zone, text))
        fragments.clear()

    def close_element(name: str) -> None:
        remaining = open_counts[name] - 1
        while open_counts[name] > max(remaining, 0):
            open_counts[open_elements.pop()[0]] -= 1

    line_zone = UNMARKED
    parts = [*_MARKUP_RE.split(html), None, None, None, None]
    tags = zip(*(parts[field::5] for field in range(5)))
    for tag_index, (text, _, is_end_tag, name, attributes) in enumerate(tags):
        zone = open_elements[-1][1]
        if text and zone != FURNITURE:
            fragments.append(unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text)))
            line_zone = zone
        if not name:
            continue
        name = name.lower()
        if name in _BLOCK_TAGS and fragments:
            flush_line()
        if is_end_tag:
            close_element("h" if name in _HEADING_TAGS else name)
        elif name not in _VOID_TAGS and (
            name in _BLOCK_TAGS or not attributes.endswith("/")
        ):
            if name in _BLOCK_TAGS and open_counts["p"]:
                close_element("p")
            if name in _IMPLICITLY_CLOSED_TAGS and open_elements[-1][0] == name:
                close_element(name)
            parent_zone = open_elements[-1][1]
            zone = _classify_zone(name, attributes, parent_zone)
            if (
                zone == FURNITURE
                and parent_zone != FURNITURE
                and tag_index in exempt_indices
            ):
                zone = _ARTICLE if name == "article" else parent_zone
            if (
                name == "h1"
                and parent_zone == FURNITURE
                and open_counts["article"]
                and wrapper_indices is None
            ):
                wrapper_indices = {
                    idx
                    for tag_name, _, idx in open_elements
                    if tag_name in _LAYOUT_TAGS
                }
            open_elements.append(
                ("h" if name in _HEADING_TAGS else name, zone, tag_index)
            )
            open_counts[open_elements[-1][0]] += 1
    flush_line()
    return lines, wrapper_indices


def _classify_zone(name: str, attributes: str, parent_zone: int) -> int:
    if name == "main":
        return MAIN
    if (
        parent_zone == FURNITURE
        or name in _BOILERPLATE_TAGS
        or (name == "header" and parent_zone == UNMARKED)
    ):
        return FURNITURE
    role = None
    if attributes and name not in ("html", "body"):
        attrs = {
            key: "".join(value)
            for key, *value in _ATTRIBUTE_RE.findall(attributes.lower())
        }
        role = attrs.get("role")
        if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
            " ", ""
        ):
            return FURNITURE
        for label in " ".join(
            attrs.get(key, "") for key in ("class", "id", "role")
        ).split():
            words = re.findall("[a-z]+", label)
            is_header = parent_zone == UNMARKED and "header" in words
            if (is_header or _BOILERPLATE_KEYWORDS.intersection(words)) and words[
                0
            ] not in _MODIFIER_KEYWORDS:
                return FURNITURE
    if parent_zone in (_ARTICLE, PROSE):
        return PROSE if name in _PROSE_TAGS else parent_zone
    if "article" in (name, role):
        return _ARTICLE
    return MAIN if role == "main" else parent_zone
