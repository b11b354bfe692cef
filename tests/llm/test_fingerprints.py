import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tendermill.llm.fingerprints import (
    GEAR,
    Chunker,
    format_fingerprint,
    containment,
    weight,
    with_fingerprint,
)
from tests.llm.support import (
    corpus,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)


def _reference_chunk_sizes(data, chunker):
    sizes, size, gear_hash = [], 0, 0
    for byte in data:
        size = size + 1
        gear_hash = (2 * gear_hash + int(GEAR[byte])) % 65536
        if (
            size == chunker.most
            or size >= chunker.least
            and gear_hash < chunker.limits[size >= chunker.normal]
        ):
            sizes, size = [*sizes, size], 0
    return sizes + [size] * (size > 0)


@given(
    st.lists(
        st.text()
        | st.integers(0, 200).map(
            lambda size: generate_text(size, size) + "=" * size * 2
        ),
        min_size=1,
    )
)
def test_chunk_boundaries_match_reference_gear_hash(texts):
    chunks = Chunker().chunks(pa.array(texts)).to_pylist()
    expected = [_reference_chunk_sizes(text.encode(), Chunker()) for text in texts]
    assert [
        [chunk % 65536 for chunk in text_chunks] for text_chunks in chunks
    ] == expected


def test_containment_measures_overlap_regardless_of_position(spark):
    prefix, suffix, unrelated = (generate_text(seed, 1000) for seed in range(3))
    text = f"{prefix} {suffix}"
    cases = [
        (text, "x" + text, 1),
        (prefix, f"{suffix} {prefix} z", 1),
        (text, f"{unrelated} {prefix}", 0.5),
        (text, unrelated, 0),
    ]
    cases += [(None, "", 1), ("", "a", 0), ("a", None, 0), ("a", "a", 1)]
    pairs = spark.createDataFrame([case[:2] for case in cases], "a string, b string")
    pairs = with_fingerprint(with_fingerprint(pairs, "a", "a"), "b", "b")
    actual = [
        score
        for (score,) in pairs.select(containment(F.col("a"), F.col("b"))).collect()
    ]
    assert actual == pytest.approx([case[2] for case in cases], abs=0.03)


def test_equal_texts_have_equal_fingerprints_regardless_of_partitioning(spark):
    docs = corpus(spark, make_edge_case_rows()).withColumn("fingerprint", F.lit("mine"))
    columns = (
        "text",
        format_fingerprint(F.col("fingerprint")),
        weight(F.col("fingerprint")),
    )
    partitioned, coalesced = (
        set(with_fingerprint(df).select(*columns).collect())
        for df in (docs, docs.coalesce(1))
    )
    assert partitioned == coalesced and len(partitioned) == len(
        {text for _, text in make_edge_case_rows()}
    )
    assert {
        (None, "", 0),
        ("", "", 0),
    } < partitioned and "Exchange" not in get_executed_plan(with_fingerprint(docs))
    assert max(size for *_, size in partitioned) == len(
        generate_text("long", 30_000).encode()
    )


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprint(corpus(spark, [])).collect() == []
