from random import Random
from zlib import crc32

from pyspark.sql import functions as F

from tendermill.llm.languages import identify_languages, train_language_identifier
from tendermill.llm.queries import language_id
from tests.llm.support import (
    corpus,
    sort_rows,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)

# Synthetic languages: three related ones that differ only by a word suffix, and one unrelated.
SUFFIXES_BY_LANGUAGE = {"es": "ción", "pt": "ção", "it": "zione", "xx": "щж"}


def _text(language, seed):
    rng = Random(seed)
    return " ".join(
        word + SUFFIXES_BY_LANGUAGE[language] * (rng.random() < 0.25)
        for word in generate_text(seed, 40).split()
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, generated, tmp_path
):
    docs = spark.read.parquet(f"{generated}/documents.parquet")
    rows = language_id(spark, generated).collect()
    true_labels = dict(docs.select("doc_id", "lang").collect())
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 4 == 2)
        and 0 <= row["score"] <= 1
        for row in rows
    )
    held_out = {row["doc_id"]: row["lang_pred"] for row in rows if row["held_out"]}
    assert len(held_out.items() & true_labels.items()) >= 0.98 * len(held_out)

    mislabelled = F.when(F.col("doc_id").isin(*held_out), "zz").otherwise(F.col("lang"))
    docs.withColumn("lang", mislabelled).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sort_rows(language_id(spark, str(tmp_path))) == sort_rows(rows)


def test_distinguishes_related_languages_with_bounded_training_sample(spark):
    rows = [
        (_text(language, f"{language}{seed}"), language)
        for language in SUFFIXES_BY_LANGUAGE
        for seed in range(150)
    ]
    rows += [(_text("es", "copied"), "es")] * 500 + [
        (None, "es"),
        ("123", "pt"),
        ("unlabelled", None),
    ]
    model = train_language_identifier(
        spark.createDataFrame(rows, "text string, lang string"), max_examples=240
    )
    assert (
        model.families.labels == ("other", "romance")
        and len(model.languages["romance"].machines) == 3
    )

    test_rows = [
        (_text(language, seed), language)
        for language in SUFFIXES_BY_LANGUAGE
        for seed in range(25)
    ]
    predictions = identify_languages(
        spark.createDataFrame(test_rows, "text string, lang string"), model
    )
    assert predictions.filter(
        "lang_pred = lang"
    ).count() >= 97 and "Exchange" not in get_executed_plan(predictions)


def test_texts_without_letters_are_undetermined(spark):
    docs = corpus(spark, [*make_edge_case_rows(), (7, "12 + 😀")]).withColumns(
        {"lang": F.lit("de"), "score": F.lit("mine")}
    )
    predictions = identify_languages(docs, train_language_identifier(docs))
    assert sort_rows(predictions.groupBy("lang_pred", "score").count()) == [
        ("de", 1.0, 8),
        ("und", 0.0, 5),
    ]


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_docs = corpus(spark, []).withColumn("lang", F.lit("de"))
    model = train_language_identifier(empty_docs)
    assert identify_languages(empty_docs, model).collect() == []
    assert (
        identify_languages(corpus(spark, [(1, "word")]), model).first()["lang_pred"]
        == "und"
    )
