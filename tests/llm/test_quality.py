"""Tests for the quality classifier, using synthetic low-quality text."""

import numpy as np
import pytest

from oddtape.llm.quality import (
    QualitySettings,
    fit_dual_coordinate_descent,
    fit_quality,
    score_quality,
)
from tests.llm.made_up import make_documents_df, make_edge_case_rows, generate_text
from tests.support import make_df, collect_records, collect_sorted_tuples

_LABELS_SCHEMA = "doc_id bigint, label int"
_NOISE_FUNCTIONS = (
    lambda word: f"{word.upper()}?!",
    lambda word: f"{word} >>",
    lambda word: f"{word} " * 6,
)


def _make_document_text(doc_id: int) -> str:
    text = generate_text(doc_id, 20 + doc_id % 200)
    return (
        " ".join(map(_NOISE_FUNCTIONS[doc_id % 3], text.split()))
        if doc_id % 4 == 0
        else text
    )


@pytest.mark.parametrize(
    "settings", [QualitySettings(), QualitySettings(sample_rows=120)]
)
def test_classifies_held_out_documents_correctly(spark, settings):
    rows = [
        (doc_id, _make_document_text(doc_id)) for doc_id in range(500)
    ] + make_edge_case_rows()
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(500) if doc_id % 5]
    labels += [(9000, None), (None, 1), (7777, 0), labels[0]]
    docs_df = make_documents_df(spark, rows)

    model = fit_quality(docs_df, make_df(spark, _LABELS_SCHEMA, labels), settings)
    scores = collect_records(score_quality(docs_df, model))

    assert [row["doc_id"] for row in scores] == [doc_id for doc_id, _ in rows]
    assert all(0 <= row["score"] <= 1 for row in scores)
    assert all(
        (row["score"] >= 0.3) == (row["doc_id"] % 4 > 0) for row in scores[:500:5]
    )
    assert scores[500]["score"] == scores[501]["score"] == scores[502]["score"]


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((60, 6)) < 0.4
    ratios = rng.standard_normal(6)
    labels = feature_mask @ ratios + rng.standard_normal(60) > 0
    settings = QualitySettings(cost=0.7, tolerance=1e-9, max_epochs=5000)
    weights, bias = fit_dual_coordinate_descent(
        list(map(np.flatnonzero, feature_mask)), labels, ratios, settings
    )

    def objective(model: np.ndarray) -> float:
        margins = np.where(labels, 1, -1) * (
            feature_mask * ratios @ model[:-1] + model[-1]
        )
        return model @ model / 2 + settings.cost * np.maximum(1 - margins, 0).sum()

    fitted_model = np.append(weights / ratios, bias)
    perturbed_models = fitted_model + 0.01 * rng.standard_normal((2000, 7))
    assert objective(fitted_model) <= min(map(objective, perturbed_models))


def test_model_fitted_without_labels_returns_neutral_scores(spark):
    model = fit_quality(
        make_documents_df(spark, []), make_df(spark, _LABELS_SCHEMA, [])
    )
    assert collect_sorted_tuples(
        score_quality(make_documents_df(spark, [(1, "ba"), (2, None)]), model)
    ) == [
        (1, 0.5),
        (2, 0.5),
    ]
    assert (
        collect_sorted_tuples(score_quality(make_documents_df(spark, []), model)) == []
    )
