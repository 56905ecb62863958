"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from oddtape.llm.pii import find_personal_data, redact_personal_data
from oddtape.llm.pii_model import (
    FEATURE_CARDINALITIES,
    estimate_reliabilities,
    fit_kind_model,
)
from tests.llm.brute_force import find_base_pii_spans
from tests.llm.made_up import make_documents_df, make_edge_case_rows
from tests.support import collect_records, collect_sorted_tuples

_FRAGMENTS = [
    *"a@b.c _x@y-z.org @ . . - + +1 ( ) 0 12 255 256 0001 1.2.3.4 é 😀 word 5555555".split(),
    *[
        " ",
        " ",
        "\n",
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+44 (20) 7946.0958",
    ],
]
_PII_CASES = {
    "Please write to Mr. {} today.": ("name", "John Q. Smith"),
    "It was signed by {} on Monday.": ("name", "Maria Garcia"),
    "She lives at {} now.": ("address", "221 Baker Street"),
    "Call {} after six.": ("telephone", "(212) 555-0147"),
    "His SSN is {}.": ("ssn", "219-09-9999"),
    "Pay to account {} soon.": ("iban", "DE89 3704 0044 0532 0130 00"),
    'Set token = "{}" first.': ("secret", "9f8e7d6c5b4a39281706f5e4d3c2b1a0"),
}
_NON_PII_TEXTS = [
    "Released under the General Public License, version 3.",
    "We sailed across Lake Geneva. Was Was Was",
    "See how-to-bake-bread-in-10-easy-steps for order 000-12-3456.",
]


def test_base_spans_match_regex_reference_and_classifier_detects_other_pii(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(_FRAGMENTS, k=12)) for _ in range(1500)]
    texts += ["1" * 3000, "1 " * 30_000, "a@b" + ".c" * 30_000, "é 1.2.3.4 " * 3000]
    texts += [
        template.format(value) for template, (_, value) in _PII_CASES.items()
    ] + _NON_PII_TEXTS
    rows = [*enumerate(texts), *make_edge_case_rows()]

    actual = collect_records(find_personal_data(make_documents_df(spark, rows)))

    assert len(actual) == len(rows)
    spans_by_text = {dict(rows)[row["doc_id"]]: row["spans"] for row in actual}
    for text, spans in spans_by_text.items():
        base_spans = [
            (span["kind"], span["start"], span["end"]) for span in spans if span["base"]
        ]
        assert base_spans == find_base_pii_spans(text), repr(text)
    for template, (kind, value) in _PII_CASES.items():
        start = template.index("{}")
        span = {"kind": kind, "start": start, "end": start + len(value), "base": False}
        assert spans_by_text[template.format(value)] == [span]
    assert [spans_by_text[text] for text in _NON_PII_TEXTS] == [[], [], []]


def test_redaction_merges_overlapping_spans_and_preserves_clean_rows(spark):
    cases = {
        "😀 a@b.co\ufeff, +1 (212) 555-0147.": "😀 <EMAIL>\ufeff, <PHONE>.",
        "1.2.3.4@b.co and 9.9.9.9": "<EMAIL> and <IP>",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    docs_df = make_documents_df(spark, [*enumerate(cases)] * 2).withColumn(
        "size", F.lit(-1)
    )
    redacted_df = redact_personal_data(docs_df, length_column="size")
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_tuples(redacted_df, "doc_id", "text", "size", "spans") == [
        (doc_id, redacted, -1 if original == redacted else len(redacted), "extra")
        for doc_id, (original, redacted) in enumerate(cases.items())
        for _ in range(2)
    ]


def test_empty_input_returns_no_spans(spark):
    assert collect_sorted_tuples(find_personal_data(make_documents_df(spark, []))) == []


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.8, 0.6])
    true_labels = np.where(rng.random((100_000, 1)) < 0.3, 1, -1)
    votes = true_labels * np.where(rng.random((100_000, 3)) < true_reliabilities, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    estimated, _ = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(true_reliabilities, abs=0.02)


def test_classifier_uses_other_features_for_spans_without_votes():
    def make_features(vote: int, prefix: int) -> dict:
        return dict(zip(FEATURE_CARDINALITIES, (vote, vote, vote, 3, 0, prefix)))

    logits = fit_kind_model(
        [make_features(2, 1) | {"count": 500}, make_features(0, 3) | {"count": 500}]
    ).logits
    positive_logit, negative_logit = (
        sum(logits[name][value] for name, value in make_features(1, prefix).items())
        for prefix in (1, 3)
    )
    assert positive_logit > 0 > negative_logit
