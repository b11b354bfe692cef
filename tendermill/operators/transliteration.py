"""Transliteration of text in any script to ASCII, in a single pass without a shuffle.

An Arrow UDF looks up the transliteration of each non-ASCII character. Native Spark expressions normalize the text,
mask ASCII values so they are not sent to Python, and apply the context rules for adjacent characters.
"""

import unicodedata
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions.spellings import (
    DOUBLER,
    INHERENT_VOWEL,
    SILENCER,
    SMALL_KANA,
    han_readings,
    transliterate_character,
)
from tendermill.functions.text import is_ascii, collapse_whitespace
from tendermill.operators.staging import TEXT_NORMALIZERS, normalize_text_columns

# Applied in order: a vowel sign replaces a consonant's inherent vowel; "shi" + small "ya" becomes "sha" and
# "ki" + small "ya" becomes "kya"; small "tsu" doubles the next consonant; any remaining markers are removed.
_CONTEXT_RULES = (
    (INHERENT_VOWEL + SILENCER, ""),
    (INHERENT_VOWEL, "a"),
    (f"(?<=sh|ch|j)i{SMALL_KANA}y|(?<=[b-z])[aeiou]{SMALL_KANA}", ""),
    (f"{DOUBLER}ch", "tch"),
    (f"{DOUBLER}([a-z])", "$1$1"),
    (f"[{SILENCER}{SMALL_KANA}{DOUBLER}]", ""),
)


def _transliterate(text: Column, readings: Mapping[str, str]) -> Column:
    @F.arrow_udf("string")
    def transliterate_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        unique_texts = [
            unicodedata.normalize("NFKC", value).lower()
            for value in encoded.dictionary.to_pylist()
        ]
        char_map = {
            ord(char): transliterate_character(char, readings)
            for char in set().union(*unique_texts)
        }
        return pa.array(
            [value.translate(char_map) for value in unique_texts], pa.string()
        ).take(encoded.indices)

    transliterated = transliterate_batch(F.when(~is_ascii(text), text))
    for pattern, replacement in _CONTEXT_RULES:
        transliterated = F.regexp_replace(transliterated, pattern, replacement)
    return F.coalesce(collapse_whitespace(transliterated), text)


def transliterate_text_columns(df: DataFrame) -> DataFrame:
    """Normalize the text columns and transliterate them to ASCII, e.g. ``Ωλ`` to ``ol`` and ``精工`` to ``jing gong``."""
    text_cols = [name for name in df.columns if name in TEXT_NORMALIZERS]
    return normalize_text_columns(df).withColumns(
        {name: _transliterate(F.col(name), han_readings()) for name in text_cols}
    )
