"""Link extraction from HTML pages.

Finding the links under a heading depends on element nesting, which built-in expressions cannot
track, so this module uses a small Arrow UDF. It parses one page at a time and returns only hrefs.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from html import unescape
from html.entities import html5
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType

from cropledger.functions import ColumnOrName

# HTML elements that never have content or an end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not markup, and elements that can't contain a heading and are implicitly closed by one.
_RAW_TEXT_ELEMENTS = ("script", "style", "textarea", "title")
_CLOSED_BY_HEADING = ("h2", "p")

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_RAW_TEXT_PATTERN = "|".join(
    rf"<{name}{_ATTRIBUTES_PATTERN}>.*?</{name}(?=[\s/>])[^>]*+>"
    for name in _RAW_TEXT_ELEMENTS
)
_NOT_RAW_TEXT_PATTERN = rf"(?!(?:{'|'.join(_RAW_TEXT_ELEMENTS)})[\s/>])"
_HTML_TOKEN_RE = re.compile(
    rf"""([^<]*+(?:<(?![a-z/!?])[^<]*+)*+)                             # text
    (?: <{_NOT_RAW_TEXT_PATTERN}(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>           # a start or end tag
      | <!--(?:-?>|.*?--!?>)
      | {_RAW_TEXT_PATTERN}
      | <(?:!(?!--)|\?|/(?![a-z]))[^>]*+>                              # a doctype or the like
      | .*                                                             # markup cut off by the page's end
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_RE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z0-9]+[;=]?)")

# (depth, tag name, attributes) for an element, or (depth, "", text) for a text node.
_Node = tuple[int, str, str]


def extract_hrefs(html: ColumnOrName) -> Column:
    """Return the href of every anchor in document order, with entities decoded."""
    return _make_href_udf(lambda page: _collect_hrefs(_parse_nodes(page)))(html)


def extract_hrefs_under_heading(html: ColumnOrName, heading: str) -> Column:
    """Return the hrefs between the first ``h2`` whose text matches ``heading`` and its next sibling ``h2``.

    Falls back to all hrefs on the page if no heading matches.
    """
    return _make_href_udf(
        lambda page: _collect_hrefs(
            _find_section_nodes(_parse_nodes(page), heading.lower())
        )
    )(html)


def _make_href_udf(
    extract: Callable[[str], list[str]],
) -> Callable[[ColumnOrName], Column]:
    def extract_page_hrefs(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract(page or "") for page in pages.to_pylist()], pa.list_(pa.string())
        )

    return arrow_udf(extract_page_hrefs, ArrayType(StringType()))


def _parse_nodes(page: str) -> list[_Node]:
    """Parse a page into nodes in document order. An end tag closes the nearest open element with that name.

    Each element is pushed and popped at most once, so parsing takes linear time even with many unclosed tags.
    """
    nodes: list[_Node] = []
    open_elements: list[str] = []
    open_counts: dict[str, int] = defaultdict(int)

    def close_element(name: str) -> None:
        remaining = open_counts[name] - 1
        while open_counts[name] > remaining >= 0:
            open_counts[open_elements.pop()] -= 1

    for text, closing_slash, name, attributes in _HTML_TOKEN_RE.findall(page):
        if text:
            nodes.append((len(open_elements), "", text))
        name = name.lower()
        if closing_slash and open_elements and open_elements[-1] == name:
            open_counts[open_elements.pop()] -= 1
        elif closing_slash:
            close_element(name)
        elif name:
            if name == "h2":
                for tag in _CLOSED_BY_HEADING:
                    close_element(tag)
            nodes.append((len(open_elements), name, attributes))
            if name not in _VOID_ELEMENTS and not attributes.endswith("/"):
                open_elements.append(name)
                open_counts[name] += 1
    return nodes


def _find_section_nodes(nodes: list[_Node], heading: str) -> Iterable[_Node]:
    for position, (depth, name, _) in enumerate(nodes):
        if name != "h2":
            continue
        end = position + 1
        while end < len(nodes) and nodes[end][0] > depth:
            end += 1
        text = "".join(
            unescape(content) for _, tag, content in nodes[position:end] if not tag
        )
        if text.strip().lower() == heading:
            return takewhile(
                lambda node: node[0] >= depth and node[:2] != (depth, "h2"), nodes[end:]
            )
    return nodes


def _collect_hrefs(nodes: Iterable[_Node]) -> list[str]:
    hrefs = (_parse_href(attributes) for _, name, attributes in nodes if name == "a")
    return [href for href in hrefs if href is not None]


def _parse_href(attributes: str) -> str | None:
    for name, *value_groups in _ATTRIBUTE_RE.findall(attributes):
        if name.lower() == "href":
            return _ENTITY_RE.sub(_decode_entity, "".join(value_groups))
    return None


def _decode_entity(entity: re.Match[str]) -> str:
    """Decode numeric references and complete entity names only, preserving query strings like ``?a=1&copy=2``."""
    text = entity.group()
    return unescape(text) if text[1] == "#" or text[1:] in html5 else text
