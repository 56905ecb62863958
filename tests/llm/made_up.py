"""Synthetic text and the edge-case rows that every text operator must handle."""

import os
import random
from collections.abc import Iterable
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba de fi go hu ka me no pu ra se tu".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]

# Column names that the operators also use, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = "id label score spans kept count version hash unwanted repeated text_key place".split()


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, _ZIPF_WEIGHTS, k=num_words))


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with null, empty, blank, non-ASCII, very long or duplicate text, or a null id."""
    texts = [
        None,
        "",
        " \t\r\n",
        "x",
        "Ünï 中文 😀\u00a0\ufeffz\x00",
        generate_text(1, 40_000),
        "a" * 30_000,
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        *[(first_id + 50, generate_text(2, 30))] * 2,
        (None, generate_text(3, 30)),
    ]


def make_df_with_conflicting_columns(
    spark: SparkSession, columns: dict[str, pa.Array]
) -> DataFrame:
    num_rows = len(next(iter(columns.values())))
    extra_columns = {
        name: pa.array(["extra"] * num_rows, pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(extra_columns | columns))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    ids, texts = list(zip(*rows)) or ((), ())
    return make_df_with_conflicting_columns(
        spark,
        {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())},
    )


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
