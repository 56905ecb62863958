"""Tests for the built-in queries on the sample tables."""

import base64
import hashlib
import math
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from oddtape.llm import queries, queries_sql
from oddtape.llm.__main__ import main
from tests.llm.brute_force import find_base_pii_spans
from tests.llm.made_up import get_tokenizer_path
from tests.support import (
    assert_rows_equal,
    project,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def texts(sample_source) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in run_sql(sample_source, "FROM documents")
    }


def _assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_documents, queries_sql.NEAR_DUPLICATE_DOCUMENTS),
        (queries.near_duplicate_embeddings, queries_sql.NEAR_DUPLICATE_EMBEDDINGS),
    ],
    ids=["documents", "embeddings"],
)
def test_near_duplicates_match_all_pairs_reference(spark, sample_source, query, sql):
    assert_rows_equal(query(spark, sample_source), run_sql(sample_source, sql))


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_held_out_accuracy(spark, sample_source, texts, query, label, threshold):
    rows = collect_records(query(spark, sample_source))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        assert row["held_out"] == (_assign_fold(row["doc_id"], 5) == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
    label_rows = run_sql(sample_source, f"FROM labels WHERE {label} IS NOT NULL")
    true_labels = {row["doc_id"]: row[label] for row in label_rows}
    eval_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert sum(
        row["predicted"] == true_labels[row["doc_id"]] for row in eval_rows
    ) >= 0.95 * len(eval_rows)


def test_flags_documents_containing_benchmark_text(spark, sample_source):
    expected_sql = """SELECT DISTINCT doc_id FROM documents JOIN benchmark
                 ON contains(lower(documents.text), lower(benchmark.text))"""
    flagged_df = queries.benchmark_contamination(spark, sample_source).filter(
        "contaminated"
    )
    assert_rows_equal(flagged_df.select("doc_id"), run_sql(sample_source, expected_sql))


def test_pii_counts_and_digests_match_reference(spark, sample_source, texts):
    rows = collect_records(queries.personal_data_spans(spark, sample_source))
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_base_pii_spans(texts[row["doc_id"]])
        span_strings, type_counts = [
            ":".join(map(str, span)) for span in spans
        ], Counter(s[0] for s in spans)
        assert all(
            row[f"n_{pii_type}"] == type_counts[pii_type]
            for pii_type in ("email", "ip", "card", "phone")
        )
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        span_diff = set(filter(None, row["spans"].split(","))) ^ set(span_strings)
        assert len(span_diff) == texts[row["doc_id"]].lower().count(
            'token = "'
        ), span_diff


def test_language_model_base_scores_match_reference(spark, sample_source, texts):
    tokens = {
        doc_id: [*text.encode().lower().split(), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id in tokens
        if _assign_fold(doc_id, 7) != 2
        for token in tokens[doc_id]
    )
    total = counts.total()
    expected = [
        {
            "doc_id": doc_id,
            "held_out": _assign_fold(doc_id, 7) == 2,
            "n_tokens": len(doc_tokens),
            "n_known": sum(token in counts for token in doc_tokens),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[t] + 1) / (total + len(counts) + 1))
                for t in doc_tokens
            ),
        }
        for doc_id, doc_tokens in tokens.items()
    ]
    rows = collect_records(queries.language_model_scores(spark, sample_source))
    assert_rows_equal(project(rows, list(expected[0])), expected)
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.token_round_trip, queries.WORD_TOKENIZER),
        (queries.token_budgets, queries.BYTE_TOKENIZER),
    ],
)
def test_cli_token_counts_match_reference_tokenizer(
    spark, sample_source, texts, tmp_path, query, name
):
    main([query.__name__, "--source", sample_source, "--output", f"{tmp_path}/result"])
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    counts = [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts.values()
    ]
    output_df = spark.read.parquet(f"{tmp_path}/result")
    assert collect_sorted_tuples(output_df, "doc_id", "n_tokens") == sorted(
        zip(texts, counts)
    )


def test_archive_round_trip_preserves_pages(spark, sample_source):
    expected = run_sql(
        sample_source,
        """SELECT page_id, strlen(body) AS payload_bytes, unhex(sha1(body)) AS payload_digest,
                  nullif(min(page_id) OVER (PARTITION BY body), page_id) AS refers_to,
                  if(refers_to IS NULL, 'response', 'revisit') AS record_type
           FROM (SELECT page_id, coalesce(html, '') AS body FROM pages)""",
    )
    for row in expected:
        row["payload_digest"] = base64.b32encode(row["payload_digest"]).decode()
    assert_rows_equal(queries.archive_round_trip(spark, sample_source), expected)
