"""Normalization and fuzzy matching for manually entered account numbers and company names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_union,
    arrays_overlap,
    coalesce,
    concat,
    flatten,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    sequence,
    substr,
    transform,
    trim,
    when,
    xxhash64,
)

from tideline.functions.columns import ascii_upper

# Legal suffixes that do not help identify a company.
LEGAL_FORMS = (
    "ag bv co company cooperative corp corporation gmbh group holding holdings inc incorporated "
    "limited llc llp ltd nv plc sa works"
).split()

DOUBLE_TYPO_LENGTHS = range(6, 48)
PREFIX_LENGTH = 12


def account_key(account_number: Column | str) -> Column:
    """Normalize an account number by trimming spaces and uppercasing ASCII letters."""
    return ascii_upper(trim(account_number))


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, collapse punctuation and whitespace into single spaces, and trim it."""
    return trim(regexp_replace(lower(name), r"[^\p{L}\p{M}\p{N}]+", " "))


def extract_core_name(name: Column) -> Column:
    """Remove legal suffixes and spaces from a normalized name."""
    return regexp_replace(name, f"( ({'|'.join(LEGAL_FORMS)}))+$| ", "")


def spellings(name: Column) -> Column:
    """Return the distinct variants of a normalized name, with spaces removed.

    These are the full name, the name without its last word (a possible legal suffix), and the core name.
    """
    variants = array(
        regexp_replace(name, " ", ""),
        regexp_replace(name, " [^ ]*$| ", ""),
        extract_core_name(name),
    )
    return array_remove(array_distinct(variants), "")


def typo_keys(spelling: Column) -> Column:
    """Return hashes of a string and all of its single-character deletion variants.

    Two strings share a key if they differ by one deletion, insertion, substitution or adjacent transposition.
    """
    return array_distinct(
        transform(_delete_up_to_one_char(spelling, lit(0)), lambda text: xxhash64(text))
    )


def double_typo_keys(spelling: Column) -> Column:
    """Like :func:`typo_keys`, but for up to two edits. Return null for strings too short to match reliably.

    Strings within two edits also have matching prefix variants, so long strings are truncated first.
    """
    keys = transform(
        _delete_up_to_two_chars(_truncate_spelling(spelling)),
        lambda text: xxhash64(text),
    )
    return when(F.length(spelling) >= DOUBLE_TYPO_LENGTHS.start, array_distinct(keys))


def fuzzy_match_keys(spelling: Column, is_core: Column) -> Column:
    """Return the single-typo keys, plus the double-typo keys for core names."""
    return array_union(
        typo_keys(spelling),
        coalesce(when(is_core, double_typo_keys(spelling)), array()),
    )


def is_fuzzy_match(
    left: Column, left_is_core: Column, right: Column, right_is_core: Column
) -> Column:
    """Check whether two spellings share any of their :func:`fuzzy_match_keys`.

    Keys are computed only when the length and edit distance checks are inconclusive. Each side deletes at most
    two characters, so the prefixes of a match differ by at most two in length and four in edit distance.
    """
    prefix_a = _truncate_spelling(left)
    prefix_b = _truncate_spelling(right)
    return (
        when(
            (F.abs(F.length(prefix_a) - F.length(prefix_b)) > 2)
            | (levenshtein(prefix_a, prefix_b, 4) < 0),
            False,
        )
        .when(levenshtein(left, right, 1) >= 0, True)
        .otherwise(
            arrays_overlap(
                fuzzy_match_keys(left, left_is_core),
                fuzzy_match_keys(right, right_is_core),
            )
        )
    )


def name_prefix(spelling: Column) -> Column:
    """Return the first ``PREFIX_LENGTH`` characters, which variants of a name usually share."""
    return F.left(spelling, lit(PREFIX_LENGTH))


def prefix_blocking_keys(prefix: Column) -> Column:
    """Build blocking keys by deleting up to two characters from a prefix, then truncating and hashing each variant.

    If two spellings share any of their :func:`fuzzy_match_keys`, their prefixes share a blocking key.
    """
    length = lit(PREFIX_LENGTH - 2)
    return array_distinct(
        transform(
            _delete_up_to_two_chars(prefix), lambda text: xxhash64(F.left(text, length))
        )
    )


def _truncate_spelling(spelling: Column) -> Column:
    return F.left(spelling, lit(DOUBLE_TYPO_LENGTHS.stop))


def _delete_up_to_two_chars(text: Column) -> Column:
    variants = _delete_up_to_one_char(text, lit(0))
    return flatten(
        transform(variants, lambda variant, pos: _delete_up_to_one_char(variant, pos))
    )


def _delete_up_to_one_char(text: Column, start_pos: Column) -> Column:
    return transform(
        sequence(start_pos, F.length(text)), lambda pos: _delete_char_at(text, pos)
    )


def _delete_char_at(text: Column, pos: Column) -> Column:
    return concat(F.left(text, pos), substr(text, pos + 2))
