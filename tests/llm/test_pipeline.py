"""Tests for the five-stage pipeline on a small corpus. All toxic text and PII are synthetic."""

import hashlib
import struct

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from oddtape.execution.sizing import BROADCAST_ROWS_SETTING
from oddtape.llm.queries import WORD_TOKENIZER
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
)
from tests.support import (
    make_arrow_table,
    collect_records,
    session_setting,
    collect_sorted_tuples,
)


def test_tokenized_output_reflects_every_stage(spark, tmp_path):
    benchmark_item = generate_text(900, 30)
    clean = {doc_id: generate_text(doc_id, 120) for doc_id in range(40)} | {
        40: None,
        41: "",
        42: generate_text(42, 20_000),
    }
    toxic = {
        doc_id: f"{generate_text(doc_id, 30)} grimp {generate_text(doc_id + 500, 30)} grimp"
        for doc_id in range(50, 65)
    }
    duplicates = {70: clean[1], 71: clean[2] + " ba"}
    contaminated = {
        80: f"{generate_text(80, 60)} {benchmark_item} {generate_text(81, 60)}"
    }
    with_pii = {90: f"{generate_text(90, 50)} jo@example.org, {generate_text(91, 50)}"}
    texts = clean | toxic | duplicates | contaminated | with_pii
    rows = [
        (doc_id, text, None, "extra", len(text or "")) for doc_id, text in texts.items()
    ]
    inputs = {
        "documents": (
            "doc_id bigint, text string, lang string, spans string, n_chars bigint",
            [*rows, rows[5]],
        ),
        "labels": (
            "doc_id bigint, toxic int",
            [(doc_id, int(doc_id in toxic)) for doc_id in range(62)],
        ),
        "benchmark": ("item_id bigint, text string", [(1, benchmark_item), (2, None)]),
    }
    for name, table in inputs.items():
        pq.write_table(make_arrow_table(*table), tmp_path / f"{name}.parquet")

    actual = collect_records(corpus_pipeline.run(spark, str(tmp_path)))

    expected = clean | {90: with_pii[90].replace("jo@example.org", "<EMAIL>")}
    assert sorted(row["doc_id"] for row in actual) == sorted(expected)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    for row in actual:
        ids = tokenizer.encode(
            expected[row["doc_id"]] or "", add_special_tokens=False
        ).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = tokenizer.decode(ids, False).encode()
        assert (row["n_tokens"], row["ids"]) == (len(ids), packed)
        assert row["ids_sha256"] == hashlib.sha256(packed).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(decoded).hexdigest()


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_preserve_clean_rows_and_columns_without_broadcasts(
    spark, sample_source, name, rows
):
    docs_df = make_documents_df(spark, rows)
    with (
        session_setting(spark, BROADCAST_ROWS_SETTING, "-1"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, sample_source)
        if name == "bpe":
            assert collect_sorted_tuples(result_df, "doc_id") == collect_sorted_tuples(
                docs_df, "doc_id"
            )
        else:
            assert result_df.columns == docs_df.columns
            assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
                docs_df.distinct() if name == "near_duplicates" else docs_df
            )
