"""Tests for the lexicon-based toxicity scorer, using synthetic insults and obfuscations."""

import random

import pytest

from oddtape.llm.folding import TextNormalizer
from oddtape.llm.toxicity import (
    Lexicon,
    LexiconMatcher,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.made_up import make_documents_df, make_edge_case_rows, generate_text
from tests.support import (
    make_df,
    get_physical_plan,
    collect_records,
    collect_sorted_tuples,
)

_LEXICON = Lexicon(
    {"slopsack": 1.0, "slop*": 0.5, "grimp": 1.0, "toad brains": 2.0, "test": 1.0},
    exceptions=("slope", "grimp valley"),
    threshold=0.02,
    padding_words=20,
)
_LABELS_SCHEMA = "doc_id bigint, label int"


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You GRIMP!", ["grimp"]),
        ("gr1mp gr!mp grïmp gri\u200bmp ｇｒｉｍｐ grіmр grimp$$$", ["grimp"] * 7),
        ("$l0p$@ck 510p54ck", ["slop*", "slopsack"] * 2),
        ("toad,\n  brain$", ["toad brains"]),
        ("pilgrimp grimps slop 7357", []),
        ("a slope in Grimp Valley", []),
        ("grimp valley grimp sloppy", ["grimp", "slop*"]),
    ],
)
def test_matcher_detects_obfuscated_terms_and_respects_exceptions(text, terms):
    matcher = LexiconMatcher(_LEXICON)
    assert [term for _, term in matcher.search(matcher.fold(text))] == terms


def test_weights_are_normalized_by_document_length(spark):
    rows = [
        (1, "slopsack " + generate_text(1, 29)),
        (2, "slopsack " + generate_text(1, 179)),
        *make_edge_case_rows(),
    ]
    rows.append((3, generate_text(2, 50_000) + " grimp" * 2000))
    docs_df = make_documents_df(spark, rows)
    scores = collect_records(score_toxicity(docs_df, _LEXICON))
    assert [row["doc_id"] for row in scores] == [doc_id for doc_id, _ in rows]
    assert [row["score"] for row in scores[:-1]] == pytest.approx([0.5, 0.2] + [0] * 10)
    assert scores[-1]["n_matches"] == 2000
    filtered_df = drop_toxic(docs_df, _LEXICON)
    assert filtered_df.columns == docs_df.columns
    assert {doc_id for doc_id, _ in rows} - {
        doc_id for (doc_id,) in collect_sorted_tuples(filtered_df, "doc_id")
    } == {1, 3}


def test_drop_toxic_filters_rows_independently_without_join(spark):
    clean_rows = [(None, "fine"), (1, "fine"), (2, None), (3, ""), (3, "")]
    filtered_df = drop_toxic(
        make_documents_df(spark, [(None, "grimp"), (1, "grimp"), *clean_rows]), _LEXICON
    )
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == clean_rows
    assert not any(
        operator in get_physical_plan(filtered_df) for operator in ("Exchange", "Join")
    )
    assert (
        collect_sorted_tuples(drop_toxic(make_documents_df(spark, []), _LEXICON)) == []
    )


def _make_text_with_terms(seed: int, terms: list[str]) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 150).split()
    for term in rng.choices(terms, k=3):
        words.insert(rng.randrange(len(words)), term)
    return " ".join(words)


def test_learned_lexicon_classifies_unseen_documents(spark):
    insults = ["grimp", "wazzock", "zlorbish", "zlorbed", "zlorbing"]
    toxic = {doc_id: _make_text_with_terms(doc_id, insults) for doc_id in range(60)}
    clean = {doc_id: generate_text(doc_id, 150) for doc_id in range(100, 400)}
    clean |= {
        doc_id: _make_text_with_terms(doc_id, ["grimp valley"])
        for doc_id in range(400, 415)
    }
    duplicates = dict.fromkeys(
        range(1000, 1200), _make_text_with_terms(0, insults) + " quince, a quince"
    )
    labels = [
        (doc_id, int(doc_id not in clean))
        for doc_id in toxic | clean | duplicates
        if doc_id % 5
    ]
    labels += [(9000, None), (9001, 0), (None, 1), labels[0]]
    unseen = {
        500: _make_text_with_terms(500, ["zl0rbz"]),
        501: _make_text_with_terms(501, ["quince"]),
    }
    unseen |= {
        502: _make_text_with_terms(502, ["wazzle"]),
        503: _make_text_with_terms(503, ["zlorance"]),
    }
    docs_df = make_documents_df(
        spark, [*(toxic | clean | duplicates | unseen).items(), *make_edge_case_rows()]
    )

    lexicon = learn_lexicon(docs_df, make_df(spark, _LABELS_SCHEMA, labels))

    assert "grimp valley" in lexicon.exceptions
    flagged = collect_sorted_tuples(
        score_toxicity(docs_df, lexicon).filter("score >= 0.5"), "doc_id"
    )
    assert {doc_id for (doc_id,) in flagged} == {*toxic, *duplicates, 500}


def test_empty_training_data_produces_empty_lexicon(spark):
    lexicon = learn_lexicon(
        make_documents_df(spark, []), make_df(spark, _LABELS_SCHEMA, [])
    )
    assert lexicon == Lexicon({})
    assert collect_sorted_tuples(
        score_toxicity(make_documents_df(spark, [(1, "grimp")]), lexicon)
    ) == [(1, 0, 0, 0)]
    assert (
        collect_sorted_tuples(score_toxicity(make_documents_df(spark, []), _LEXICON))
        == []
    )


def test_text_normalization_is_idempotent():
    normalize = TextNormalizer()
    words = normalize(" ".join(f"x{chr(code_point)}" for code_point in range(0x530)))
    assert normalize(" ".join(words)) == words
