"""Tests for benchmark decontamination. All benchmark questions here are synthetic."""

import pytest

from oddtape.llm.decontamination import drop_contaminated, flag_contaminated
from tests.llm.made_up import make_documents_df, make_edge_case_rows, generate_text
from tests.support import collect_records, collect_sorted_tuples

_QUESTION_TEMPLATE = (
    "{0} walks {3} {6} to the market while {1} cycles {4} {6} along the river. "
    "If {2} then walks another {5} {7}, how much farther has the cyclist travelled in all?"
)
_ORIGINAL_QUESTION = _QUESTION_TEMPLATE.format(
    "Alice", "Bob", "Alice", 3, 12, 3, "km", "km"
)
_PASSAGE = generate_text(50, 40).split()
_BENCHMARK_ITEMS = [
    *[
        (1, _ORIGINAL_QUESTION),
        (2, " ".join(_PASSAGE)),
        (2, " ".join(_PASSAGE)),
        (3, "Is a whale a fish?"),
    ],
    *[(4, "ba de"), (5, None), (6, " ? "), (None, generate_text(51, 20))],
]
# Maps each text to its expected (item_id, reparameterised) match, or None if uncontaminated.
_CASES = {
    _ORIGINAL_QUESTION: (1, False),
    _ORIGINAL_QUESTION.upper().replace(" ", "!!\n"): (1, False),
    _QUESTION_TEMPLATE.format(
        "Zork", "Mary Ann", "Zork", 4.5, "twenty-one", 4.5, "m", "m"
    ): (1, True),
    _QUESTION_TEMPLATE.format(
        "Zork", "Quill", "Zork", 7, "1,000", 7, "miles", "miles"
    ): (1, True),
    _QUESTION_TEMPLATE.format(
        "Zork", "Quill", "Quill", 7, 9, 7, "miles", "miles"
    ): None,
    _QUESTION_TEMPLATE.format("Zork", "Zork", "Zork", 7, 9, 7, "miles", "miles"): None,
    _QUESTION_TEMPLATE.format("Zork", "Quill", "Zork", 7, 9, 8, "miles", "miles"): None,
    _QUESTION_TEMPLATE.format("Zork", "Quill", "Zork", 7, 9, 7, "miles", "hours"): None,
    " ".join(_PASSAGE[10:23]): (2, False),
    " ".join(_PASSAGE[10:22]): None,
    " ".join([*_PASSAGE[:9], "inserted", *_PASSAGE[9:18]]): (2, False),
    "is a whale a fish": (3, False),
    "ba de": None,
}


@pytest.fixture
def benchmark(spark):
    return make_documents_df(spark, _BENCHMARK_ITEMS, "item_id")


def test_flags_only_verbatim_and_reparameterised_items(spark, benchmark):
    rows = [
        (doc_id, f"{generate_text(doc_id, 80)} x. {text} y. ba de")
        for doc_id, text in enumerate(_CASES)
    ]
    rows += [
        (100, "Ba, de!"),
        (101, f"{generate_text(4, 30_000)} {_ORIGINAL_QUESTION}"),
        (102, generate_text(51, 20)),
    ]
    flags = collect_records(
        flag_contaminated(
            make_documents_df(spark, rows + make_edge_case_rows()), benchmark
        )
    )
    assert len(flags) == len(rows + make_edge_case_rows())
    actual = {
        row["doc_id"]: (row["item_id"], row["reparameterised"])
        for row in flags
        if row["contaminated"]
    }
    expected = {doc_id: match for doc_id, match in enumerate(_CASES.values()) if match}
    assert actual == expected | {100: (4, False), 101: (1, False), 102: (None, False)}


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark, benchmark):
    docs_df = make_documents_df(
        spark,
        [
            (1, _ORIGINAL_QUESTION),
            (1, _ORIGINAL_QUESTION),
            (2, "x"),
            (2, "x"),
            (3, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id") == [(2,), (2,), (3,)]


def test_handles_empty_documents_or_benchmark(spark, benchmark):
    assert (
        collect_sorted_tuples(
            flag_contaminated(make_documents_df(spark, []), benchmark)
        )
        == []
    )
    flags_df = flag_contaminated(
        make_documents_df(spark, [(1, None)]), make_documents_df(spark, [], "item_id")
    )
    assert collect_sorted_tuples(flags_df) == [(1, False, 0, None, 0, False)]
