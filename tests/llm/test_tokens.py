"""Tests for BPE encoding, decoding and prefix counts against the `tokenizers` library."""

import json
import random
import struct

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from oddtape.llm import bpe
from oddtape.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, read_tokenizer
from oddtape.llm.token_counts import (
    count_tokens,
    longest_prefix_within,
    tokens_in_prefix,
)
from oddtape.llm.vocabulary import load_vocabulary
from tests.llm.made_up import make_documents_df, make_edge_case_rows, get_tokenizer_path
from tests.support import collect_records, collect_sorted_tuples

_FRAGMENTS = [
    *"the ing aaaa a l re ve s 're 'll 'S ' '' 12 3456 ... ---- ! < |> é e\u0301 İ ΟΣ 中文 😀".split(),
    *"unbelievable internationalisation <|endoftext|> <|startoftext|> <|ENDOFTEXT|>".split(),
    *[
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        "\x00",
        "\x7f",
        "\x85",
    ],
    *["\u00a0", "\u2003", "\u3000", "\u200b", "\u0301", "\ufeff", "’"],
]


def _make_fuzz_rows(num_rows: int) -> list[tuple[int, str]]:
    rng = random.Random(0)
    return [
        (doc_id, "".join(rng.choices(_FRAGMENTS, k=doc_id % 14 + 1)))
        for doc_id in range(num_rows)
    ]


def _encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("name", "packed"), [(WORD_TOKENIZER, True), (BYTE_TOKENIZER, False)]
)
def test_encode_and_decode_match_reference_tokenizer(spark, name, packed):
    rows = _make_fuzz_rows(3000) + make_edge_case_rows()
    vocabulary = read_tokenizer(name)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    actual = collect_records(
        bpe.decode(
            bpe.encode(make_documents_df(spark, rows), vocabulary, packed), vocabulary
        )
    )
    assert [row["doc_id"] for row in actual] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(actual, rows):
        ids = _encode_token_ids(tokenizer, text)
        assert row["ids"] == (
            struct.pack(f"<{len(ids)}I", *ids) if packed else ids
        ), repr(text)
        assert row["text"] == tokenizer.decode(ids, skip_special_tokens=False)
        assert name == WORD_TOKENIZER or row["text"] == (text or "")


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    encoded_df = spark.sql(
        "VALUES (1, array(64, NULL, -1, 999999, 65)), (2, NULL), (3, array(127)) t(doc_id, ids)"
    )
    decoded_df = bpe.decode(encoded_df, read_tokenizer(BYTE_TOKENIZER))
    assert collect_sorted_tuples(decoded_df, "doc_id", "text") == [
        (1, "ab"),
        (2, ""),
        (3, "\ufffd"),
    ]


def test_prefix_counts_match_encoding_each_prefix_separately(spark):
    rows = _make_fuzz_rows(2000)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    counts_df = count_tokens(
        make_documents_df(spark, rows), read_tokenizer(BYTE_TOKENIZER), 5, True
    )
    prefix_tokens = F.col("prefix_tokens")
    derived_columns = {
        "after_nine": tokens_in_prefix(prefix_tokens, F.lit(9)),
        "within_two": longest_prefix_within(prefix_tokens, F.lit(2)),
    }
    for row, (_, text) in zip(
        collect_records(counts_df.withColumns(derived_columns)), rows, strict=True
    ):
        counts = [
            len(_encode_token_ids(tokenizer, text[:end]))
            for end in range(len(text) + 1)
        ]
        assert row["prefix_tokens"] == counts[1:], repr(text)
        assert row["after_nine"] == counts[min(9, len(text))]
        for column, budget in (("fitting_chars", 5), ("within_two", 2)):
            assert row[column] == max(
                end for end, count in enumerate(counts) if count <= budget
            )


def test_token_counts_for_edge_cases_and_budget_boundary(spark):
    rows = [(1, " a" * 512), (2, " a" * 513), *make_edge_case_rows()]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    actual = collect_records(
        count_tokens(
            make_documents_df(spark, rows), read_tokenizer(BYTE_TOKENIZER), 512
        )
    )
    for row, (doc_id, text) in zip(actual, rows, strict=True):
        num_tokens = len(_encode_token_ids(tokenizer, text))
        num_bytes = len((text or "").encode())
        assert list(row.values())[:4] == [
            doc_id,
            num_bytes,
            num_tokens,
            num_tokens > 512,
        ]
    assert [row["fitting_chars"] for row in actual[:4]] == [1024, 1024, 0, 0]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_tables_and_missing_text(spark, rows):
    docs_df = make_documents_df(spark, rows)
    vocabulary = read_tokenizer(BYTE_TOKENIZER)
    decoded_df = bpe.decode(bpe.encode(docs_df, vocabulary, packed=True), vocabulary)
    assert collect_sorted_tuples(decoded_df) == [
        (doc_id, b"", "") for doc_id, _ in rows
    ]
    assert collect_sorted_tuples(count_tokens(docs_df, vocabulary, 9)) == [
        (doc_id, 0, 0, False, 0) for doc_id, _ in rows
    ]


def test_rejects_unsupported_tokenizer_configs(spark, tmp_path):
    config = json.loads(
        Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER)).to_str()
    )
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="white space"):
        load_vocabulary(tmp_path / "unsplit.json")
    with pytest.raises(ValueError, match="normalizer"):
        count_tokens(make_documents_df(spark, []), read_tokenizer(WORD_TOKENIZER), 9)
