"""Determine which HTML elements are visible from their tags, attributes and CSS styles."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import count
from typing import NamedTuple

from tideline.llm.html_tree import Element

# Elements whose content is not rendered by a browser with scripting enabled.
NON_RENDERED_TAGS = frozenset(
    "annotation audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style symbol "
    "template title video".split()
)
_SUPPORTED_PROPERTIES = frozenset(
    "display font-size list-style-type opacity text-align visibility white-space".split()
)

_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_SIMPLE_SELECTOR_PATTERN = re.compile(r"[.#]?[\w-]++")
_COMPOUND_SELECTOR_PATTERN = re.compile(
    rf"(>?)\s*+((?:{_SIMPLE_SELECTOR_PATTERN.pattern})++)"
)
_SELECTOR_PATTERN = re.compile(rf"(?!>)(?:{_COMPOUND_SELECTOR_PATTERN.pattern}\s*+)+")
_ZERO_VALUE_PATTERN = re.compile(r"(?:0++\.?+0*+|\.0++)(?:[a-z]*|%)")

# ((importance, specificity, source order), value). The greatest tuple takes precedence in the cascade.
Declaration = tuple[tuple[bool, int, int], str]


class SelectorMatches(NamedTuple):
    """Bitmasks of the selector steps matched by an element's ``parent`` and by any of its ``ancestors``."""

    parent: int = 0
    ancestors: int = 0


class _SelectorStep(NamedTuple):
    """A compound selector such as ``div.note``. Steps are numbered consecutively; the last holds the declarations."""

    number: int
    names: frozenset[str]
    combinator: str | None
    declared: dict[str, Declaration]

    def follows(self, matches: SelectorMatches) -> bool:
        mask = matches.parent if self.combinator == ">" else matches.ancestors
        return self.combinator is None or bool(mask >> (self.number - 1) & 1)


class Stylesheet:
    """A page's CSS rules with tag, class and ID selectors, including combinations like ``nav > ul.menu .closed``.

    Selectors are matched top-down, so the cost is independent of an element's depth. Unsupported
    selectors and conditional rules are ignored, so any text they would hide remains in the output.
    """

    def __init__(self, css_sources: list[str]):
        self._steps: dict[str, list[_SelectorStep]] = defaultdict(list)
        self._declared: dict[str, dict[str, Declaration]] = {}
        self._numbers = count()
        tokens = re.split(
            r"([{}])", "".join(_COMMENT_PATTERN.sub("", css) for css in css_sources)
        )
        depth = 0
        selectors = ""
        for position, (text, brace) in enumerate(zip(tokens[::2], tokens[1::2])):
            if brace == "{":
                depth, selectors = depth + 1, "" if depth else text.rpartition(";")[2]
            else:
                self._add(selectors, _parse_declarations(text), position)
                depth, selectors = max(depth - 1, 0), ""

    def of(
        self, element: Element, matches: SelectorMatches
    ) -> tuple[dict[str, str], SelectorMatches]:
        """Return the element's cascaded style, without inherited values, and the selector matches for its children."""
        attributes = element.attributes
        cascaded = {}
        match_mask = 0
        if self._steps:
            classes = (f".{name}" for name in attributes.get("class", "").split())
            names = {element.tag, f"#{attributes.get('id', '')}", *classes}
            for step in (step for name in names for step in self._steps.get(name, ())):
                if step.names <= names and step.follows(matches):
                    match_mask |= 1 << step.number
                    _apply_cascade(cascaded, step.declared)
            matches = SelectorMatches(match_mask, matches.ancestors | match_mask)
        if "style" in attributes:
            inline = _parse_declarations(_COMMENT_PATTERN.sub("", attributes["style"]))
            _apply_cascade(
                cascaded,
                {
                    name: ((important, 1000, 0), value)
                    for name, (important, value) in inline.items()
                },
            )
        return {name: value for name, (_, value) in cascaded.items()}, matches

    def _add(
        self, selectors: str, declarations: dict[str, tuple[bool, str]], position: int
    ) -> None:
        for selector in filter(None, map(str.strip, selectors.split(","))):
            if declarations and _SELECTOR_PATTERN.fullmatch(selector):
                rank = (
                    sum(
                        {".": 10, "#": 100}.get(name[0], 1)
                        for name in _SIMPLE_SELECTOR_PATTERN.findall(selector)
                    ),
                    position,
                )
                ranked = {
                    key: ((important, *rank), value)
                    for key, (important, value) in declarations.items()
                }
                if selector not in self._declared:
                    self._file_steps(selector)
                _apply_cascade(self._declared[selector], ranked)

    def _file_steps(self, selector: str) -> None:
        """Index each step by its last simple selector, so an element is only tested against candidate steps."""
        for index, (combinator, compound) in enumerate(
            _COMPOUND_SELECTOR_PATTERN.findall(selector)
        ):
            names = [
                name if name[0] in ".#" else name.lower()
                for name in _SIMPLE_SELECTOR_PATTERN.findall(compound)
            ]
            step = _SelectorStep(
                next(self._numbers), frozenset(names), combinator if index else None, {}
            )
            self._steps[names[-1]].append(step)
            self._declared[selector] = step.declared


def is_subtree_hidden(element: Element, style: dict[str, str]) -> bool:
    """Return whether an element and all its descendants are hidden."""
    attributes = element.attributes
    hidden_by_default = "hidden" in attributes or (
        element.tag == "dialog" and "open" not in attributes
    )
    return (
        element.tag in NON_RENDERED_TAGS
        or style.get("display", "none" if hidden_by_default else "") == "none"
        or bool(_ZERO_VALUE_PATTERN.fullmatch(style.get("opacity", "1")))
    )


def is_visibility_hidden(style: dict[str, str], inherited: bool) -> bool:
    """Return whether ``visibility`` hides an element's own text. Descendants can override it."""
    return {"hidden": True, "collapse": True, "visible": False}.get(
        style.get("visibility"), inherited
    )


def has_zero_font_size(style: dict[str, str], inherited: bool) -> bool:
    """Return whether an element's font size is zero. A relative size is zero if the parent's size is."""
    size = style.get("font-size", "inherit")
    is_relative = size.endswith(("%", "em", "inherit")) and not size.endswith("rem")
    return bool(_ZERO_VALUE_PATTERN.fullmatch(size)) or (inherited and is_relative)


def get_visible_children(element: Element) -> list[Element | str]:
    """Return the children to render: only the summary for a closed ``details``, the value for a text or button input."""
    attributes = element.attributes
    if element.tag == "details" and "open" not in attributes:
        return [
            child
            for child in element.children
            if isinstance(child, Element) and child.tag == "summary"
        ][:1]
    if element.tag == "input" and attributes.get("type", "text").lower() in (
        "button",
        "reset",
        "submit",
        "text",
    ):
        return [attributes.get("value", "")]
    return element.children


def _parse_declarations(text: str) -> dict[str, tuple[bool, str]]:
    declarations = {}
    for declaration in text.lower().split(";"):
        name, _, value = declaration.partition(":")
        value, important, _ = value.partition("!")
        if (name := name.strip()) in _SUPPORTED_PROPERTIES and bool(
            important
        ) >= declarations.get(name, (False,))[0]:
            declarations[name] = bool(important), value.strip()
    return declarations


def _apply_cascade(
    cascaded: dict[str, Declaration], declarations: dict[str, Declaration]
) -> None:
    for name, declaration in declarations.items():
        cascaded[name] = max(cascaded.get(name, declaration), declaration)
