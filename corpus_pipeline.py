"""Corpus pipeline: toxicity filtering, deduplication, decontamination, PII redaction and BPE.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the source directory, and processes the
full output of the previous stage. All but the last preserve their input columns, including extra
ones, and empty input yields empty output. Null and empty texts pass every filter and produce no
tokens. Duplicate rows are removed in the near-duplicate stage.

Stages that run Python code call `limit_arrow_batches` on the session to reduce executor memory use.
"""

from pyspark.sql import DataFrame, SparkSession

from oddtape.execution.scratch import materialize
from oddtape.llm.corpus import limit_arrow_batches
from oddtape.llm.decontamination import drop_contaminated
from oddtape.llm.jaccard import drop_near_duplicates
from oddtape.llm.pii import redact_personal_data
from oddtape.llm.queries import read_table, round_trip_digests, training_labels
from oddtape.llm.toxicity import drop_toxic, learn_lexicon


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labelled source documents."""
    limit_arrow_batches(spark)
    labels = training_labels(spark, sf_dir, "toxic")
    return drop_toxic(
        docs, learn_lexicon(read_table(spark, sf_dir, "documents"), labels)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the source `benchmark` table."""
    limit_arrow_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and update `n_chars` for modified texts."""
    return redact_personal_data(docs, length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token IDs, with digests of the IDs and the decoded text."""
    limit_arrow_batches(spark)
    return round_trip_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
