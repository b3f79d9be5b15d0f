"""Parse real-world HTML into an element tree, inserting implied tags where they are omitted.

The parser follows the HTML standard's tree construction rules where they affect text visibility and placement.
It runs in time linear in the page length and uses no recursion, even on malformed or deeply nested markup.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr li listing main menu nav ol p pre search section summary table ul xmp".split()
)
FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
FOREIGN_TAGS = frozenset({"math", "svg"})
CELLS = frozenset({"td", "th"})
ROW_GROUPS = frozenset({"tbody", "tfoot", "thead"})
TABLE_PART_TAGS = CELLS | ROW_GROUPS | {"caption", "colgroup", "tr"}
SCOPE_TAGS = CELLS | {
    "applet",
    "button",
    "caption",
    "marquee",
    "object",
    "table",
    "template",
}

# Open elements are also indexed by these categories, for constant-time lookup of the innermost one in each.
_TAG_CATEGORIES = {
    "#scope": SCOPE_TAGS,
    "#block": BLOCK_TAGS | SCOPE_TAGS,
    "#item_scope": (BLOCK_TAGS | SCOPE_TAGS) - {"address", "div", "p"},
    "#heading": HEADING_TAGS,
    "#definition": {"dd", "dt"},
    "#ruby_text": {"rp", "rt"},
    "#row_group": ROW_GROUPS,
    "#foreign": FOREIGN_TAGS,
}
_STACK_KEYS_BY_TAG = {
    tag: (tag, *(k for k, tags in _TAG_CATEGORIES.items() if tag in tags))
    for tags in _TAG_CATEGORIES.values()
    for tag in tags
}
# Start tag -> (target, boundary). The tag closes the innermost open target, unless a boundary element is nearer.
_IMPLIED_END_TAGS = {
    "li": ("li", "#item_scope"),
    "dd": ("#definition", "#item_scope"),
    "dt": ("#definition", "#item_scope"),
    "rp": ("#ruby_text", "ruby"),
    "rt": ("#ruby_text", "ruby"),
    "option": ("option", "select"),
    "optgroup": ("optgroup", "select"),
    "button": ("button", "#scope"),
    "a": ("a", "#block"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    ends_with_block: bool = False


def parse(page: str) -> tuple[Element, list[str]]:
    """Return a page's body element, which also contains the head's elements, and the source of its stylesheets."""
    builder = _TreeBuilder()
    css_sources = []
    position = 0
    page = (
        page.removeprefix("\N{BOM}")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    while match := _MARKUP_PATTERN.search(page, position):
        builder.text(_unescape(page[position : match.start()]))
        position = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            builder.end(tag)
            continue
        attributes = dict(_parse_attributes(match[3]))
        if (
            builder.start(tag, attributes, match[3].endswith("/"))
            and tag in RAW_TEXT_TAGS
        ):
            end = _RAW_TEXT_END_PATTERNS[tag].search(page, position).start()
            builder.text(
                _unescape(page[position:end])
                if tag == "textarea"
                else page[position:end]
            )
            if tag == "style" and attributes.get("media", "all") in (
                "",
                "all",
                "screen",
            ):
                css_sources.append(page[position:end])
            position = end
    builder.text(_unescape(page[position:]))
    return builder.body, css_sources


class _TreeBuilder:
    def __init__(self) -> None:
        self.body = Element("body")
        self._open = [self.body]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(text)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> bool:
        """Handle a start tag and return whether it leaves a new element open."""
        if tag in ("html", "head", "body"):
            return False
        if tag in TABLE_PART_TAGS and not self._prepare_table_part(tag):
            return False
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close("#foreign", "foreignobject")
            self._close("p", "#scope")
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._close("#heading", "#scope")
        if tag == "table":
            self._close("table", "#scope")
        element = Element(tag, attributes)
        if tag in VOID_TAGS or (
            self_closing and (tag in FOREIGN_TAGS or self._nearest("#foreign"))
        ):
            self._open[-1].children.append(element)
            return False
        self._push(element)
        return True

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag, {})
        elif tag == "template":
            self._close(tag, tag)
        elif tag in TABLE_PART_TAGS or tag == "table":
            self._close(tag, "table")
        elif tag in BLOCK_TAGS or tag in SCOPE_TAGS:
            if (
                not self._close("#heading" if tag in HEADING_TAGS else tag, "#scope")
                and tag == "p"
            ):
                self._open[-1].children.append(Element("p"))
        elif (
            not self._close(tag, "#block")
            and tag in FORMATTING_TAGS
            and self._nearest(tag) > self._nearest("#scope")
        ):
            self._open[self._nearest(tag)].ends_with_block = True

    def _prepare_table_part(self, tag: str) -> bool:
        """Close open table elements that cannot contain ``tag``, and insert any implied row group and row."""
        parent_depth = self._nearest("table")
        if parent_depth <= self._nearest("template"):
            return False
        required_ancestors = [("#row_group", "tbody"), ("tr", "tr")][
            : 2 if tag in CELLS else tag == "tr"
        ]
        for key, implied_tag in required_ancestors:
            if self._nearest(key) < parent_depth:
                self._pop_to(parent_depth + 1)
                self._push(Element(implied_tag))
            parent_depth = self._nearest(key)
        self._pop_to(parent_depth + 1)
        return True

    def _nearest(self, key: str) -> int:
        """Return the depth of the innermost open element with this tag or category, or 0 if there is none."""
        depths = self._depths.get(key)
        return depths[-1] if depths else 0

    def _close(self, target: str, boundary: str) -> bool:
        depth = self._nearest(target)
        if not depth or depth < self._nearest(boundary):
            return False
        self._pop_to(depth)
        return True

    def _push(self, element: Element) -> None:
        self._open[-1].children.append(element)
        for key in _get_stack_keys(element.tag):
            self._depths[key].append(len(self._open))
        self._open.append(element)

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth or self._open[-1].ends_with_block:
            for key in _get_stack_keys(self._open.pop().tag):
                self._depths[key].pop()


def _get_stack_keys(tag: str) -> Iterable[str]:
    return _STACK_KEYS_BY_TAG.get(tag) or (tag,)


def _parse_attributes(source: str) -> Iterator[tuple[str, str]]:
    """Yield (name, value) pairs in reverse order, so a dict keeps the first occurrence of a duplicate attribute."""
    for name, *value_groups in reversed(_ATTRIBUTE_PATTERN.findall(source)):
        yield name.lower(), _unescape("".join(value_groups))


def _unescape(text: str) -> str:
    """Decode character references, first truncating overlong numbers to stay within Python's int conversion limit."""
    return (
        html.unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )
