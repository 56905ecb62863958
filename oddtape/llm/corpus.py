"""Shared input preparation for the text operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddtape.execution.sizing import prepare_lookup_table

ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession, size: str = "2m") -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default allows 64 MB, and each task holds several off-heap copies of a batch. The
    setting persists for the session and does not affect results.
    """
    if spark.conf.get(ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(ARROW_BYTES_SETTING, size)


def sanitize_text(column: str = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only `doc_id`, sanitized `text` and `extra_columns`, to avoid name collisions."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_columns
    )


def select_labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and a boolean `label` for each labelled document.

    `labels` has `doc_id` and `label` (0 or 1). Nulls and other values are ignored, and
    conflicting labels resolve to 1.
    """
    valid_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("label") == 1).alias("label"))
    )
    return select_texts(docs).join(prepare_lookup_table(valid_labels), "doc_id")


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join `docs` with `ids` on `doc_id`, preserving all columns and rows with a null id."""
    excluded_ids = ids.select(F.col("doc_id").alias("unwanted"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["unwanted"], "left_anti"
    )
