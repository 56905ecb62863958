"""Tests for writing, normalising and reading WARC archives."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pyarrow as pa
import pytest

from oddtape.llm import warc
from tests.llm.made_up import generate_text, make_df_with_conflicting_columns
from tests.support import make_df, collect_records, collect_sorted_tuples


def _make_pages_df(spark, rows):
    ids, urls, bodies = list(zip(*rows)) or ((), (), ())
    columns = {"page_id": pa.array(ids, pa.int64())}
    columns |= {
        "url": pa.array(urls, pa.string()),
        "html": pa.array(bodies, pa.string()),
    }
    return make_df_with_conflicting_columns(spark, columns)


def _compute_digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def _read_gzip_members(path: Path) -> list[bytes]:
    members, remaining = [], path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    return members


def test_round_trip_with_revisits_and_edge_case_pages(spark, tmp_path):
    # Synthetic content that mimics a WARC record boundary.
    fake_boundary = "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\né"
    url = "http://example.org/"
    rows = [(7, url, "same"), (3, None, "same"), (3, None, "same"), (None, url, "same")]
    rows += [
        (5, url, None),
        (4, url, ""),
        (8, url + fake_boundary, fake_boundary),
        (9, url, generate_text(1, 400_000)),
    ]
    archives_df = warc.write_archives(
        _make_pages_df(spark, rows), str(tmp_path / "who le"), archive_bytes=700
    )
    index_df = warc.normalise_archives(archives_df, str(tmp_path / "seekable"))

    original_ids = [3, None, None, 3, 4, None, None, None]
    expected = [
        (
            page_id,
            len((html or "").encode()),
            _compute_digest(html),
            "revisit" if original_id else "response",
            original_id,
        )
        for (page_id, _, html), original_id in zip(rows, original_ids)
    ]
    resolved = collect_sorted_tuples(warc.resolve_revisits(warc.read_records(index_df)))
    assert sorted(resolved, key=repr) == sorted(expected, key=repr)
    responses_df = warc.read_records(index_df.filter("record_type = 'response'"))
    assert dict(collect_sorted_tuples(responses_df, "page_id", "payload")) == {
        page_id: html.encode()
        for (page_id, _, html), original_id in zip(rows, original_ids)
        if not original_id
    }

    source_archives = [
        _read_gzip_members(path) for path in (tmp_path / "who le").glob("*.warc.gz")
    ]
    seekable_archives = [
        _read_gzip_members(path) for path in (tmp_path / "seekable").glob("*.warc.gz")
    ]
    assert sorted(source_archives) == sorted(
        [b"".join(members)] for members in seekable_archives
    )
    assert 1 < len(seekable_archives) < sum(map(len, seekable_archives)) == len(rows)


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = _make_pages_df(
        spark, [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "éé"), (4, "u", "éé")]
    )
    archives_df = warc.write_archives(
        pages_df, str(tmp_path / "whole"), min_revisit_bytes=4
    )
    records_df = warc.read_records(
        warc.normalise_archives(archives_df, str(tmp_path / "seekable"))
    )
    record_types = [
        record_type
        for _, record_type in collect_sorted_tuples(
            records_df, "page_id", "record_type"
        )
    ]
    assert record_types == ["response", "response", "response", "revisit"]
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path / "whole"))


def test_preserves_external_archive_bytes_and_rejects_truncated_archive(
    spark, tmp_path
):
    records = [
        b"WARC/1.0\r\nwarc-type: warcinfo\r\nCONTENT-LENGTH: 2\r\n\r\n\xff\x00\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type:\r\n resource\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    ]
    (tmp_path / "good.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(records[0][:-5]))
    valid, truncated = (
        [(str(tmp_path / f"{name}.warc.gz"),)] for name in ("good", "cut")
    )

    paths_df = make_df(spark, "path string", [*valid, *valid, (None,)])
    index_rows = collect_records(
        warc.normalise_archives(paths_df, str(tmp_path / "seekable")).orderBy("offset")
    )
    (archive_bytes,) = [
        path.read_bytes() for path in (tmp_path / "seekable").glob("*.warc.gz")
    ]
    assert [
        gzip.decompress(archive_bytes[row["offset"] :][: row["length"]])
        for row in index_rows
    ] == records
    assert [row["record_type"] for row in index_rows] == ["warcinfo", "resource"]
    with pytest.raises(Exception, match="cut.warc.gz is damaged"):
        warc.normalise_archives(
            make_df(spark, "path string", truncated), str(tmp_path / "failed")
        )
    assert not list((tmp_path / "failed").glob("[!.]*"))


def test_empty_input_produces_no_records(spark, tmp_path):
    archives_df = warc.write_archives(
        _make_pages_df(spark, []), str(tmp_path / "whole")
    )
    index_df = warc.normalise_archives(archives_df, str(tmp_path / "seekable"))
    assert (
        collect_sorted_tuples(warc.resolve_revisits(warc.read_records(index_df))) == []
    )
