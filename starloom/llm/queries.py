"""Queries that run each operator with production settings on the full tables in a directory.

Where an operator returns texts, spans or token ids, the query reports counts and digests.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from starloom.llm.decontamination import detect_contamination
from starloom.llm.language_model import score_documents, train_class_model
from starloom.llm.near_duplicates import find_near_duplicate_groups
from starloom.llm.packing import tokenize_and_split, ids_checksum, pack_pieces
from starloom.llm.pii import detect_pii
from starloom.llm.pii_candidates import STRICT_PATTERNS
from starloom.llm.quality_rules import evaluate_quality
from starloom.llm.repeats import remove_repeats
from starloom.llm.token_counts import count_tokens
from starloom.llm.url_filters import UrlPolicy, label_pages_by_content, evaluate_urls

# DuckDB equivalents of the queries that are fully expressible in SQL, named after each query.
SQL_FOLDER = Path(__file__).parent / "sql"

CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

# Editorial allow/block rules for the crawl, keyed by host and path.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    """Return the path to a tokenizer file under the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split them into pieces that fit a training sequence."""
    return tokenize_and_split(
        docs, get_tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )


def query_pii(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the strict pattern matches."""

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(strict_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    strict_spans = F.filter("spans", lambda span: span["probability"].isNull())
    return detect_pii(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in STRICT_PATTERNS),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def query_language_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's likelihood under a model trained with a one-seventh holdout."""
    docs = read_table(spark, source_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scores = score_documents(docs, train_class_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def query_packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document piece's checksum and position in the packed training sequences."""
    pieces = build_training_pieces(read_table(spark, source_dir, "documents"))
    return pack_pieces(pieces.select("*", ids_checksum()).drop("ids"), SEQUENCE_TOKENS)


def query_quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate each document against the quality rules, with thresholds calibrated per language."""
    docs, labels = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    result_cols = ["base_failed", "kept", "worst_rule", "limit_scale"]
    return evaluate_quality(docs, labels).select("doc_id", *count_cols, *result_cols)


def query_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's tokens and report how much of it fits the context window."""
    docs = read_table(spark, source_dir, "documents")
    return count_tokens(docs, get_tokenizer_path("piece_bpe_32k.model"), CONTEXT_TOKENS)


def query_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best alignment for each."""
    return detect_contamination(
        *(read_table(spark, source_dir, name) for name in ("documents", "benchmark"))
    )


def query_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to the content of its host's pages."""
    pages = read_table(spark, source_dir, "pages")
    return evaluate_urls(pages, label_pages_by_content(pages), UrlPolicy(URL_RULES))


def query_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the copy to keep."""
    return find_near_duplicate_groups(read_table(spark, source_dir, "documents"))


def query_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words that repeat earlier passages, and hash the remaining text."""
    cleaned = remove_repeats(read_table(spark, source_dir, "documents"))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)
