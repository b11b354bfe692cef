"""Queries that run each corpus operator with production settings on the full ``documents`` or ``pages`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.llm.fingerprints import with_fingerprint
from tendermill.llm.languages import identify_languages, train_language_identifier
from tendermill.llm.main_text import extract_main_text, train_content_model
from tendermill.llm.near_duplicates import find_near_duplicate_classes
from tendermill.llm.packing import assemble_sequences, pack_sequences
from tendermill.llm.page_labels import label_pages
from tendermill.llm.pre_tokens import TokenizerFile
from tendermill.llm.quality import score_quality
from tendermill.llm.secret_scans import LITERAL, PATTERNS, find_secrets
from tendermill.llm.segmentation import encode_n_best
from tendermill.llm.substrings import remove_repeats
from tendermill.llm.token_counts import count_tokens
from tendermill.llm.token_pieces import tokenize_into_pieces
from tendermill.sources.tables import spread

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 1024
_PIECE_KEY = ("doc_id", "piece", "ids_crc32")


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table, partitioned across all cores even if it is a single file."""
    return spread(spark.read.parquet(f"{data_dir}/{table}.parquet"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages, returning each document's remaining text and the removed offsets."""
    return remove_repeats(read_corpus(spark, data_dir).select("doc_id", "text"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, rule votes, probability of being good and ``kept`` flag."""
    return score_quality(read_corpus(spark, data_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with counts and a digest of the regex matches.

    A span covers the full match, so an assignment's span starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_sortable_span(finding: Column) -> Column:
        kind = finding["kind"]
        start = finding["match_start"]
        span = F.concat_ws(":", kind, start, finding["end"])
        return F.struct(
            start,
            F.array_position(F.lit([*PATTERNS, LITERAL]), kind),
            span.alias("span"),
        )

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(findings, to_sortable_span))["span"], ","
        )

    return find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, and flag documents that exceed the context length."""
    counts_df = count_tokens(
        read_corpus(spark, data_dir),
        TokenizerFile.read(SENTENCEPIECE_MODEL, tokenizer_dir),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def sentencepiece_n_best(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's three best SentencePiece segmentations, with a round-trip check for each."""
    return encode_n_best(
        read_corpus(spark, data_dir),
        TokenizerFile.read(SENTENCEPIECE_MODEL, tokenizer_dir),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates into classes, and flag all but each class's representative document."""
    return find_near_duplicate_classes(read_corpus(spark, data_dir))


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, using a model trained on labels derived from the pages."""
    pages = read_corpus(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, train_content_model(label_pages(pages)))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document by its set of content-defined chunks."""
    return with_fingerprint(read_corpus(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def _tokenize_with_checksums(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer = TokenizerFile.read(PACKING_TOKENIZER, tokenizer_dir)
    return tokenize_into_pieces(
        docs, tokenizer, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    ).withColumn("ids_crc32", F.crc32("ids"))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document piece a position in the training sequences, with a checksum in place of its token ids."""
    return pack_sequences(
        _tokenize_with_checksums(docs, tokenizer_dir).drop("ids"),
        SEQUENCE_TOKENS,
        key=_PIECE_KEY,
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the training sequence packing plan for the full corpus."""
    return build_packing_plan(read_corpus(spark, data_dir), tokenizer_dir)


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assemble token ids into training sequences according to the packing plan."""
    pieces_df = _tokenize_with_checksums(read_corpus(spark, data_dir), tokenizer_dir)
    return assemble_sequences(
        pack_sequences(pieces_df, SEQUENCE_TOKENS, key=_PIECE_KEY)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents by id hash as a test set.

    Documents with a null id are excluded from both the training and test sets.
    """
    docs = read_corpus(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    predictions_df = identify_languages(
        docs, train_language_identifier(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        F.coalesce(is_held_out, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )
