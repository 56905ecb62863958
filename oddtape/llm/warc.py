"""Write WARC 1.1 archives, make them seekable, and read records by offset.

An archive gzipped as a single stream can only be read sequentially. `normalise_archives`
decompresses it once, rewrites each record as a separate gzip member and lists the members in a
sidecar index. Spark can then partition reads by index row, and filtering the index limits reads to
the matching records.

Tasks stream files through PyArrow, so shared mounts, HDFS, S3 and GCS are all supported. Files are
published atomically, and a retried task writes identical bytes.
"""

import base64
import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddtape.execution.files import Folder
from oddtape.execution.scratch import checkpoint, materialize
from oddtape.execution.sizing import prepare_lookup_table
from oddtape.llm.batches import Batches
from oddtape.llm.corpus import sanitize_text

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
# Characters exempt from percent-encoding, in addition to letters, digits and "-._~".
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLOCK_BYTES = 1 << 20
_INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to single-stream gzip archives.

    Returns the `path` of each archive. `output_dir` must be new or empty. Archives roll over at
    `archive_bytes` of uncompressed data. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the smallest id is a response and the rest are revisit records.

    Null html becomes an empty payload and a null URL becomes `about:blank`. Payloads are never
    truncated. Rows that tie for the smallest id are all responses, and a row with a null id is
    never a revisit target. Other columns are ignored, and empty input produces no archives.
    """
    target = _require_empty_folder(pages.sparkSession, output_dir)
    timestamp = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    payloads = pages.select(
        F.col("page_id").cast("long"),
        "url",
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicates = (
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    records = (
        payloads.join(prepare_lookup_table(duplicates), "content", "left")
        .select("page_id", "url", "payload", "first_id")
        .sortWithinPartitions("page_id", "url", "payload")
        .withColumn("place", F.monotonically_increasing_id())
    )
    write = partial(
        _write_partition, target.uri, archive_bytes, f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"
    )
    paths = checkpoint(records.mapInArrow(write, "path string"))
    target.touch("_SUCCESS")
    return paths


def normalise_archives(archives: DataFrame, output_dir: str) -> DataFrame:
    """Rewrite the gzipped archive at each `path` with one member per record and a sidecar index.

    Returns `read_index` of `output_dir`, which must be new or empty. Records of any size are copied
    byte for byte, and multi-member input is supported. Null and duplicate paths are skipped. A
    corrupt archive fails the job with its path in the error.
    """
    target = _require_empty_folder(archives.sparkSession, output_dir)
    paths = archives.select("path").dropna().distinct()
    partitioned = paths.repartition(max(archives.count(), 1))
    rewritten = partitioned.mapInArrow(
        partial(_normalise_partition, target.uri), "path string"
    )
    rewritten.write.format("noop").mode("append").save()
    target.touch("_SUCCESS")
    return read_index(archives.sparkSession, output_dir)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `archive`, `offset`, `length`, `record_type`, `record_id` and `url`."""
    index = spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter="*.idx", mode="FAILFAST"
    )
    return index.withColumn(
        "archive", F.concat(F.lit(f"{Folder(spark, folder).uri}/"), "archive")
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by the given index rows.

    Returns `record_id`, `record_type`, `page_id`, `url`, `refers_to_record`, `payload_digest`
    (base32 SHA-1) and `payload`, with HTTP headers stripped. The job fails if a response payload
    does not match its declared SHA-1 digest. Missing header fields are null.
    """
    members = index.select("archive", "offset", "length").sortWithinPartitions(
        "archive", "offset"
    )
    schema = (
        "record_id string, record_type string, page_id long, url string, "
        "refers_to_record string, payload_digest string, payload binary"
    )
    return members.mapInArrow(_read_partition, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return payload metadata for each record, resolving revisits to their original responses.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to`, the
    response's page id. `payload_bytes` and `refers_to` are null if a revisit's response is missing.
    """
    with_sizes = records.withColumn("bytes", F.length("payload").cast("long"))
    metadata = materialize(with_sizes.drop("payload", "url"))
    responses = (
        metadata.filter("record_type = 'response'")
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.min("page_id").alias("refers_to"), F.min("bytes").alias("full_bytes"))
    )
    revisits = metadata.filter("record_type = 'revisit'")
    # Materialize the responses so Spark can split join partitions skewed by a very common payload.
    resolved = revisits.join(materialize(responses), "refers_to_record", "left")
    non_revisits = metadata.filter("record_type IS DISTINCT FROM 'revisit'")
    return resolved.unionByName(
        non_revisits.withColumn("full_bytes", F.col("bytes")), allowMissingColumns=True
    ).selectExpr(
        "page_id",
        "full_bytes AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def _require_empty_folder(spark: SparkSession, location: str) -> Folder:
    folder = Folder(spark, location)
    if next(folder.glob_backwards("*"), None):
        raise FileExistsError(f"{location} is not empty")
    return folder


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


@contextmanager
def _create_atomically(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this attempt, then rename it on success."""
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{uuid4().hex}.draft"
    fs.create_dir(path)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BLOCK_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr(key_parts)).urn}>"


def _format_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    digest = _digest(page["payload"])
    is_revisit = page["first_id"] not in (None, page["page_id"])
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _BLANK_LINE
        + (b"" if is_revisit else payload)
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_SAFE_CHARS),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(page["first_id"], digest) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    ]
    return b"".join(
        [b"WARC/1.1", "".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def _write_partition(
    folder: str, archive_bytes: int, date: str, batches: Batches
) -> Batches:
    pages = _rows(batches)
    for first_page in pages:
        name = f"pages-{first_page['place']:016x}.warc.gz"
        with (
            _create_atomically(folder, name) as stream,
            gzip.GzipFile("", "wb", 1, stream, 0) as archive,
        ):
            for page in chain([first_page], pages):
                archive.write(_format_record(page, date))
                if archive.tell() >= archive_bytes:
                    break
        yield pa.record_batch({"path": [f"{folder}/{name}"]})


def _read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next header's raw bytes and fields keyed by lowercase name, or None at EOF."""
    while (version := stream.readline(_BLOCK_BYTES)).isspace():
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {version[:20]!r}")
    lines, fields, name = [version], {}, None
    while (line := stream.readline()).rstrip(b"\r\n"):
        lines.append(line)
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    if not line or not fields.get("content-length", "").isdigit():
        raise ValueError("a record's header is cut off or has no length")
    return b"".join([*lines, line]), fields


def _copy_as_gzip_member(
    header: bytes, length: int, source: BinaryIO, target: pa.NativeFile
) -> None:
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    target.write(compressor.compress(header))
    while length:
        block = source.read(min(length, _BLOCK_BYTES))
        if not block:
            raise ValueError("a record is cut off")
        target.write(compressor.compress(block))
        length -= len(block)
    target.write(compressor.compress(_BLANK_LINE) + compressor.flush())


def _normalise_archive(path: str, folder: str) -> None:
    # Prefix a hash of the path, since archives in different folders may share a file name.
    stem = quote(path.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc"), "")
    name = f"{uuid5(NAMESPACE_URL, path).hex[:16]}-{stem.replace('%', '_')}.warc.gz"
    with (
        _open(path) as stream,
        gzip.GzipFile(fileobj=stream, mode="rb") as source,
        _create_atomically(folder, f"{name}.idx") as index,
        _create_atomically(folder, name) as target,
    ):
        while parsed_header := _read_header(source):
            (header, fields), offset = parsed_header, target.tell()
            _copy_as_gzip_member(header, int(fields["content-length"]), source, target)
            entry = {
                "archive": name,
                "offset": offset,
                "length": target.tell() - offset,
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "url": fields.get("warc-target-uri"),
            }
            index.write(f"{json.dumps(entry)}\n".encode())


def _normalise_partition(folder: str, batches: Batches) -> Batches:
    for batch in batches:
        for path in batch["path"].to_pylist():
            try:
                _normalise_archive(path, folder)
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error
        yield batch


def _parse_member(member: bytes) -> dict:
    stream = io.BytesIO(zlib.decompress(member, _GZIP_WBITS))
    _, fields = _read_header(stream)
    payload = stream.read(int(fields["content-length"]))
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    record_type = fields.get("warc-type")
    record_id = fields.get("warc-record-id")
    algorithm, _, expected = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    digest = expected if record_type == "revisit" else _digest(payload)
    can_verify = (
        record_type == "response"
        and algorithm == "SHA1"
        and len(expected) == len(digest)
    )
    if can_verify and expected != digest:
        raise ValueError(f"the payload of record {record_id} does not have its digest")
    return {
        "record_id": record_id,
        "record_type": record_type,
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest or None,
        "payload": payload,
    }


def _read_partition(batches: Batches) -> Batches:
    records, buffered_bytes = [], 0
    for path, members in groupby(_rows(batches), itemgetter("archive")):
        with _open(path) as archive:
            for member in members:
                records.append(
                    _parse_member(archive.read_at(member["length"], member["offset"]))
                )
                buffered_bytes += member["length"] + len(records[-1]["payload"])
                if buffered_bytes >= 8 * _BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
