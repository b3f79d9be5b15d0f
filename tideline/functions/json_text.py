"""Strict JSON parsing that preserves the raw text of values.

Spark's ``from_json`` ignores trailing content after the first value and re-serializes non-string values:
high-precision numbers are converted through a double, and objects lose their whitespace.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

_PUNCTUATION = re.compile(r"[ \t\n\r,:]*")
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")
_INTEGER = re.compile(r"-?[0-9]+")


class JsonNumber(str):
    """The raw text of a JSON number."""


def parse_object(text: str | None) -> dict | None:
    """Parse a JSON object with numbers as :class:`JsonNumber`. Return None unless the input is exactly one object."""
    try:
        value = json.loads(
            text or "",
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=_reject_constant,
        )
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def as_integer(value: object) -> int | None:
    """Convert a parsed JSON integer to an int, or return None for any other value.

    The input is truncated to 30 characters, which still exceeds any realistic count.
    """
    return (
        int(value[:30])
        if isinstance(value, JsonNumber) and _INTEGER.fullmatch(value)
        else None
    )


def as_text(value: str | bool | None) -> str | None:
    """Return a string's content, or the raw text of a number or boolean. Lone surrogates become ``?``."""
    if isinstance(value, str):
        return value if value.isascii() else _LONE_SURROGATE.sub("?", value)
    return None if value is None else json.dumps(value)


def iter_raw_elements(text: str) -> Iterator[str]:
    """Yield the raw text of each element of a valid JSON array, or of an object's alternating keys and values."""
    decoder = json.JSONDecoder(parse_int=JsonNumber)
    text = text.strip()
    start = _PUNCTUATION.match(text, 1).end()
    while start < len(text) - 1:
        end = decoder.raw_decode(text, start)[1]
        yield text[start:end]
        start = _PUNCTUATION.match(text, end).end()


def extract_raw_fields(text: str) -> dict[str, str]:
    """Map each key of a valid JSON object to the raw text of its value."""
    elements = list(iter_raw_elements(text))
    return dict(zip(map(json.loads, elements[::2]), elements[1::2]))


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
