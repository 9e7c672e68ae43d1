"""Document keys and helpers that work regardless of a table's other columns.

A document table must have `doc_id` and `text`. Ids may be null or duplicated, so documents are
identified by a composite key of id and text hash. Rows with the same key are treated as the same
document and get the same result. Documents are ordered by id (nulls last), then by text hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from starloom.operators.joins import lookup

DOC_KEY = ["doc_order", "text_hash"]


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Return `column` as `text`, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias("text")


def key_columns() -> list[Column]:
    return [
        coalesce(doc_id(), lit(2**63 - 1)).alias("doc_order"),
        xxhash64(coalesce(col("text").cast("string"), lit(""))).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id`, the document key columns and the sanitized `text`."""
    return docs.select(doc_id(), *key_columns(), sanitize_text())


def with_text(selected_docs: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `text` from `docs` onto `selected_docs`, which must have one row per document key."""
    return (
        select_keyed_texts(docs)
        .drop("doc_id")
        .dropDuplicates(DOC_KEY)
        .join(selected_docs, DOC_KEY)
    )


def exclude_documents(
    docs: DataFrame, excluded_keys: DataFrame, once: bool = False
) -> DataFrame:
    """Anti-join `docs` against `excluded_keys` and return the remaining rows unchanged.

    If `once` is true, also deduplicate on the document key.
    """
    keyed_rows = docs.select(*key_columns(), struct("*").alias("row"))
    if once:
        keyed_rows = keyed_rows.dropDuplicates(DOC_KEY).join(
            excluded_keys, DOC_KEY, "left_anti"
        )
    else:
        keyed_rows = lookup(
            keyed_rows, excluded_keys.select(DOC_KEY).distinct(), DOC_KEY, "left_anti"
        )
    return keyed_rows.select("row.*")
