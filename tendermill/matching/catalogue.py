"""Build a product catalogue from free-text descriptions.

Each description is normalized to a product name by removing what varies between offers of the same product:
terms and conditions, brand, article number and pack size. Rare misspellings of a common name are corrected,
and names with the same words, ignoring order, repetition and plurals, are merged into one product.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions.aggregates import value_at_max_weight
from tendermill.functions.tenders import product_kind
from tendermill.functions.text import has_text, collapse_whitespace
from tendermill.matching.typos import count_descriptions, find_one_edit_links
from tendermill.scaling.joins import skew_safe_join
from tendermill.storage.scratch import materialize, with_row_ids

# Maps each pack size unit to its base unit and conversion factor.
PACK_UNITS = {
    "kg": ("g", 1000.0),
    "g": ("g", 1.0),
    "mg": ("g", 0.001),
    "ug": ("g", 0.000001),
    "l": ("ml", 1000.0),
    "ml": ("ml", 1.0),
    "cc": ("ml", 1.0),
}
# Spanish articles and prepositions that don't distinguish products. "con" and "sin" do, so they are excluded.
STOP_WORDS = (
    "a",
    "al",
    "de",
    "del",
    "el",
    "en",
    "la",
    "las",
    "los",
    "para",
    "por",
    "y",
)
# Spanish words that come before or after a number to express, for example, a size, grade or duration.
WORDS_BEFORE_NUMBER = (
    "aro",
    "calibre",
    "codigo",
    "etapa",
    "modelo",
    "ndeg",
    "no",
    "o",
    "ref",
    "tope",
    "x",
)
WORDS_AFTER_NUMBER = (
    "categoria",
    "cuerpos",
    "dias",
    "eur",
    "hojas",
    "horas",
    "meses",
    "pulgadas",
    "unidades",
)


def _build_fuzzy_pattern(word: str) -> str:
    """Build a regex matching the word with at most one letter substituted, deleted or inserted."""
    variants = (f"{word[:i]}[a-z]?{word[i]}?{word[i + 1 :]}" for i in range(len(word)))
    return rf"\b(?:{'|'.join(variants)})"


_SENTENCE_BREAK = r"\. (?=\D)"
_BRAND = rf"(?:\bmarca|, {_build_fuzzy_pattern('marca')}) ([^,.;]+)"
_PACK_CONTENT = rf"(?<![\w.,])(\d+(?:[.,]\d+)?) ?({'|'.join(PACK_UNITS)})(?![\w/])"
_PACK_COUNT = r"\b(?:pack|caja|juego|set) (?:x|de) ?(\d{1,9})\b"
_OFFER_DETAILS = "|".join(
    [
        _BRAND,
        _PACK_COUNT,
        r"\btallas? [\w-]+",
        rf"\b(?:{'|'.join(WORDS_BEFORE_NUMBER)})\.? ?(?=\d)",
        # Any other number, including additional dimensions and its unit.
        rf"\d\S*(?: x \d\S*)*+(?: (?:[a-z]{{1,2}}\d?(?:/\w+)?|{'|'.join(WORDS_AFTER_NUMBER)})\b)?",
    ]
)

# A trailing sentence shared by this many product kinds is boilerplate (terms and conditions), not a product attribute.
_BOILERPLATE_KINDS = 3
# A name is treated as a typo if a name one edit away is at least this many times as frequent.
_TYPO_FREQUENCY_RATIO = 4
_MIN_CORRECTED_LENGTH = 4


def _strip_boilerplate(descriptions: DataFrame) -> DataFrame:
    """Add ``specific``: the description without the boilerplate sentences shared by many product kinds."""
    sentences = descriptions.select(
        "text_id",
        product_kind(F.col("description")).alias("kind"),
        F.posexplode(
            F.split(F.rtrim("description", F.lit(".")), _SENTENCE_BREAK)
        ).alias("position", "sentence"),
    )
    trailing = sentences.filter(F.col("position") > 0)
    kind_counts = trailing.groupBy("sentence").agg(
        F.count_distinct("kind").alias("kinds")
    )
    stripped = (
        skew_safe_join(
            trailing,
            kind_counts.filter(F.col("kinds") >= _BOILERPLATE_KINDS),
            ["sentence"],
            "left_anti",
        )
        .unionByName(sentences.filter(F.col("position") == 0))
        .groupBy("text_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "sentence"))).alias("kept")
        )
        .select("text_id", F.array_join("kept.sentence", "; ").alias("specific"))
    )
    return descriptions.join(stripped, "text_id")


def _with_offer_details(descriptions: DataFrame) -> DataFrame:
    """Parse ``specific`` into the product's ``name``, brand and pack size."""

    def extract_or_null(pattern: str, group: int) -> Column:
        return F.nullif(F.regexp_extract("specific", pattern, group), F.lit(""))

    conversions = F.create_map(
        *(
            entry
            for unit, (base, factor) in PACK_UNITS.items()
            for entry in (
                F.lit(unit),
                F.struct(F.lit(base).alias("base"), F.lit(factor).alias("factor")),
            )
        )
    )
    conversion = F.try_element_at(conversions, extract_or_null(_PACK_CONTENT, 2))
    amount = F.translate(extract_or_null(_PACK_CONTENT, 1), ",", ".").try_cast("double")
    words = collapse_whitespace(
        F.regexp_replace(
            F.regexp_replace("specific", _OFFER_DETAILS, " "), r"\P{L}", " "
        )
    )
    return descriptions.select(
        "description",
        "entries",
        F.when(has_text(words), words).otherwise(F.col("description")).alias("name"),
        F.trim(extract_or_null(_BRAND, 1)).alias("brand"),
        extract_or_null(_PACK_COUNT, 1).cast("int").alias("pack_count"),
        (amount * conversion["factor"]).alias("pack_amount"),
        conversion["base"].alias("pack_unit"),
    )


def _with_typo_corrections(names: DataFrame) -> DataFrame:
    """Add ``corrected``: a much more frequent name one edit away, falling back to the name itself.

    Corrections are not transitive, so two common names such as ``arena`` and ``avena`` stay separate.
    """
    names = with_row_ids(names, "text_id")
    links = find_one_edit_links(names, "name", _MIN_CORRECTED_LENGTH)
    rare = F.least("node", "neighbour")
    common = F.greatest("node", "neighbour")
    corrections = (
        links.filter(common["entries"] >= rare["entries"] * _TYPO_FREQUENCY_RATIO)
        .groupBy(rare["text_id"].alias("text_id"))
        .agg(F.max(common)["text_id"].alias("meant"))
        .join(
            names.select(
                F.col("text_id").alias("meant"), F.col("name").alias("corrected")
            ),
            "meant",
        )
    )
    corrected = F.coalesce("corrected", "name").alias("corrected")
    return names.join(corrections, "text_id", "left").select(
        "name", "entries", corrected
    )


def _word_set_key(name: Column) -> Column:
    """Build a match key from the name's distinct words, ignoring order, stop words and plural endings."""
    words = F.array_except(F.split(name, " "), F.lit(list(STOP_WORDS)))
    stems = F.transform(
        words, lambda word: F.regexp_replace(word, r"(?<=\w{3})(?:es|e|s)\z", "")
    )
    return F.when(
        F.array_size(words) > 0,
        F.array_join(F.sort_array(F.array_distinct(stems)), " "),
    ).otherwise(name)


def build_product_catalogue(tenders: DataFrame) -> DataFrame:
    """Map each distinct description to a product and extract its brand and pack size.

    ``product_name`` is the product's most common name and ``family`` is that name's first word. ``pack_amount`` is
    in grams or millilitres, so that prices are comparable across pack sizes.
    """
    descriptions = with_row_ids(count_descriptions(tenders), "text_id")
    offers = materialize(_with_offer_details(_strip_boilerplate(descriptions)))
    names = _with_typo_corrections(
        offers.groupBy("name").agg(F.sum("entries").alias("entries"))
    )
    names = materialize(
        names.withColumn("product_id", F.md5(_word_set_key(F.col("corrected"))))
    )
    products = names.groupBy("product_id").agg(
        value_at_max_weight("corrected", "entries").alias("product_name"),
        F.sum("entries").alias("product_entries"),
    )
    named_products = skew_safe_join(
        names.select("name", "product_id"), products, ["product_id"]
    )
    return skew_safe_join(offers, named_products, ["name"]).select(
        "description",
        "product_id",
        "product_name",
        product_kind(F.col("product_name")).alias("family"),
        "brand",
        "pack_count",
        "pack_amount",
        "pack_unit",
        "entries",
        "product_entries",
    )
