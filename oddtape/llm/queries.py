"""Queries that run each corpus operator on its full table in a source directory.

The directory holds `documents`, `labels`, `benchmark`, `embeddings` and `pages` as
`<name>.parquet`. The TOKENIZER_DIR environment variable points to the tokenizer directory.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddtape.execution.scratch import scratch_path
from oddtape.llm import bpe, warc
from oddtape.llm.decontamination import flag_contaminated
from oddtape.llm.embeddings import near_duplicate_vectors
from oddtape.llm.jaccard import jaccard_join
from oddtape.llm.language_model import score_documents
from oddtape.llm.pii import find_personal_data
from oddtape.llm.pii_labelers import PII_KINDS
from oddtape.llm.quality import fit_quality, score_quality
from oddtape.llm.token_counts import count_tokens
from oddtape.llm.toxicity import learn_lexicon, score_toxicity
from oddtape.llm.vocabulary import Vocabulary, load_vocabulary

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def read_tokenizer(name: str, directory: str | None = None) -> Vocabulary:
    return load_vocabulary(os.path.join(directory or os.environ["TOKENIZER_DIR"], name))


def training_labels(spark: SparkSession, source: str, label_col: str) -> DataFrame:
    """Read `label_col` from `labels`, excluding the 20% holdout set."""
    labels = read_table(spark, source, "labels")
    return labels.filter(_assign_fold(5) != 0).select(
        "doc_id", F.col(label_col).alias("label")
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return jaccard_join(read_table(spark, source, "documents"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's probability of being high quality, with a decision threshold of 0.3."""
    docs = read_table(spark, source, "documents")
    model = fit_quality(docs, training_labels(spark, source, "quality"))
    return _select_predictions(score_quality(docs, model), 0.3)


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label."""
    return near_duplicate_vectors(
        read_table(spark, source, "embeddings"), within="label"
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII as `kind:start:end`, with counts and a digest of base spans."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    return find_personal_data(read_table(spark, source, "documents")).select(
        "doc_id",
        *(
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in PII_KINDS
            if kind.base
        ),
        F.sha2(format_spans(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log probability under a trigram model fit on 6/7 of the corpus."""
    scores = score_documents(
        read_table(spark, source, "documents"), training=_assign_fold(7) != 2
    )
    return scores.selectExpr("doc_id", "NOT training AS held_out", *scores.columns[2:])


def token_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    return round_trip_digests(read_table(spark, source, "documents")).drop("ids")


def round_trip_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode `docs`, returning the packed `ids`, the token count and both digests."""
    return bpe.encode_and_decode(docs, read_tokenizer(WORD_TOKENIZER)).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
        "ids",
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity using a learned lexicon, with a decision threshold of 0.5."""
    docs = read_table(spark, source, "documents")
    lexicon = learn_lexicon(docs, training_labels(spark, source, "toxic"))
    return _select_predictions(score_toxicity(docs, lexicon), 0.5)


def token_budgets(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's token count, over-limit flag and longest prefix within the limit."""
    docs = read_table(spark, source, "documents")
    return count_tokens(docs, read_tokenizer(BYTE_TOKENIZER), TOKEN_LIMIT)


def archive_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write the pages as whole-file gzip WARCs, normalise them and read them back via the index."""
    archives = warc.write_archives(
        read_table(spark, source, "pages"), scratch_path(spark, "warc")
    )
    index = warc.normalise_archives(archives, scratch_path(spark, "seekable-warc"))
    return warc.resolve_revisits(warc.read_records(index))


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _select_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
