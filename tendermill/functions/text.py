"""Text normalization and whole-word search."""

import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII replacements for letters and symbols that accent stripping doesn't cover.
ASCII_REPLACEMENTS = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "ø": "o",
    "º": "o",
    "ª": "a",
    "°": "deg",
    "€": "EUR",
    "²": "2",
    "³": "3",
    "×": "x",
    "\N{MICRO SIGN}": "u",
    "\N{EN DASH}": "-",
    "\N{NO-BREAK SPACE}": " ",
    "\N{LEFT SINGLE QUOTATION MARK}": "'",
    "\N{RIGHT SINGLE QUOTATION MARK}": "'",
    "\N{LEFT DOUBLE QUOTATION MARK}": '"',
    "\N{RIGHT DOUBLE QUOTATION MARK}": '"',
}

_COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))

_WHITE_SPACE = r"[\t-\r\x1c-\x20]+"

_SPANISH_LETTERS = "áéíóúüñÁÉÍÓÚÜÑ"


def _build_single_char_replacements() -> dict[str, str]:
    """Map accented lowercase Latin letters to their base letters, and include single-character ASCII replacements."""
    replacements = {
        char: replacement
        for char, replacement in ASCII_REPLACEMENTS.items()
        if len(replacement) == 1
    }
    for letter in map(chr, range(0x00C0, 0x1F00)):
        base = unicodedata.normalize("NFD", letter)[0]
        if base != letter and unicodedata.name(letter).startswith("LATIN SMALL"):
            replacements[letter] = replacements.get(base, base)
    return replacements


_SINGLE_CHAR_REPLACEMENTS = _build_single_char_replacements()


def is_ascii(text: Column) -> Column:
    """Return whether the text contains only ASCII (single-byte) characters."""
    return F.octet_length(text) == F.length(text)


def has_text(text: Column | str) -> Column:
    """Return a filter condition that matches non-null, non-empty strings."""
    return (F.col(text) if isinstance(text, str) else text) != ""


def collapse_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return F.trim(F.regexp_replace(text, _WHITE_SPACE, " "))


def _normalize_unicode(text: Column) -> Column:
    # ``translate`` deletes characters that have no replacement, which removes the combining marks.
    normalized = F.translate(
        F.lower(text),
        "".join(_SINGLE_CHAR_REPLACEMENTS) + _COMBINING_MARKS,
        "".join(_SINGLE_CHAR_REPLACEMENTS.values()),
    )
    for char, replacement in ASCII_REPLACEMENTS.items():
        if len(replacement) > 1:
            normalized = F.replace(normalized, F.lit(char), F.lit(replacement))
    return collapse_whitespace(normalized)


def _normalize_simple_spanish(text: Column) -> Column:
    base_letters = "".join(
        _SINGLE_CHAR_REPLACEMENTS[letter.lower()] for letter in _SPANISH_LETTERS
    )
    return F.trim(
        F.lower(
            F.when(is_ascii(text), text).otherwise(
                F.translate(text, _SPANISH_LETTERS, base_letters)
            )
        )
    )


def normalize_text(text: Column) -> Column:
    """Lowercase, strip accents and collapse whitespace. Null becomes ``''``; non-Latin scripts pass through.

    Symbols are replaced after lowercasing, so ``€`` becomes uppercase ``EUR``.
    """
    # Fast path: most cells are single-spaced Spanish text, where a much cheaper expression gives the same result.
    needs_slow_path = text.rlike(f"[^ -~{_SPANISH_LETTERS}]") | text.contains("  ")
    return F.coalesce(
        F.when(needs_slow_path, _normalize_unicode(text)).otherwise(
            _normalize_simple_spanish(text)
        ),
        F.lit(""),
    )


def normalize_wording(text: Column) -> Column:
    """Apply ``normalize_text`` and lowercase the result. Used for searchable fields: tender names and descriptions."""
    return F.lower(normalize_text(text))


def matched_terms(text: Column, terms: Sequence[str]) -> Column:
    """Return the distinct normalized ``terms`` that occur in the text with no adjacent ASCII letter or digit."""
    if not all(re.search(r"\S", term) for term in terms):
        raise ValueError("search terms must not be blank")
    matches = []
    for term in terms:
        # Spark constant-folds these literals, so each pattern is built and compiled once.
        normalized_term = normalize_wording(F.lit(term))
        pattern = F.concat(
            F.lit(r"(?<![A-Za-z0-9])\Q"), normalized_term, F.lit(r"\E(?![A-Za-z0-9])")
        )
        matches.append(
            F.when(
                text.contains(normalized_term) & F.regexp_like(text, pattern),
                normalized_term,
            )
        )
    return F.array_distinct(F.array_compact(F.array(*matches).cast("array<string>")))
