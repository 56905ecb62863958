"""Look up the training-set n-gram counts for every token in a corpus.

The counts grow with the corpus, so they are never collected or broadcast. Documents are packed into
chunks of a few megabytes. Each chunk sends its distinct n-grams, with their local training counts,
to the shards that own them. Each shard sums the counts and returns the totals in request order, so
responses need no keys. Pre-aggregation limits skew: an n-gram costs one entry per chunk regardless
of its frequency.

Words are identified by 64-bit hashes, and longer n-grams by their shard plus a 40-bit hash. Shards
have a fixed size, so the collision rate stays at about one n-gram in a million at any scale.
"""

import math
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddtape.llm.batches import (
    Batches,
    to_binary_array,
    get_value_bytes,
    get_lengths,
    to_list_array,
    lengths_to_offsets,
    row_sums,
    run_starts,
    rebatch_by_size,
    to_numpy,
)
from oddtape.llm.words import mix64, ngram_hashes, split_on_spaces

_END_OF_TEXT = 0
_WORD_KEY_BYTES, _NGRAM_KEY_BYTES = 8, 5
# Each count takes one byte in `small`. Counts at or above this value overflow into `large`.
_OVERFLOW_MARKER = 255
_SIZE_HEADER_FORMAT = "<QQ"
_RESPONSE_SCHEMA = "chunk long, n int, shard int, small binary, large array<long>"
_CHUNK_SCHEMA = (
    "chunk long, doc_ids array<long>, training array<boolean>, lengths array<long>, "
    "tokens binary, word_shards binary"
)


class Ngrams(NamedTuple):
    """A chunk's distinct n-grams for a single n, in request order."""

    of_token: np.ndarray
    shards: np.ndarray
    training_counts: np.ndarray


@dataclass(frozen=True)
class Chunk:
    """Consecutive documents. `tokens` holds word and end-of-text IDs, assigned by frequency rank."""

    doc_ids: pa.Array
    training: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray
    word_shards: np.ndarray

    def ngrams(self, order: int, num_shards: int) -> Iterator[Ngrams]:
        """Yield the n-grams for n from 1 to `order`, padding the start of each document.

        An n-gram's shard is the sum of its words' shards modulo `num_shards`, so the request order
        can be rebuilt without hashes. Within a shard, n-grams with equal small counts are grouped
        to improve compression.
        """
        doc_starts = lengths_to_offsets(self.lengths)[:-1]
        vocab_size = len(self.word_shards)
        training_mask = np.repeat(self.training, self.lengths)
        ngram_ids = self.tokens
        shard_ids = self.word_shards
        for n in range(1, order + 1):
            if n > 1:
                prev_ids = np.roll(ngram_ids, 1)
                prev_ids[doc_starts] = len(shard_ids)
                pairs, ngram_ids = np.unique(
                    prev_ids * vocab_size + self.tokens, return_inverse=True
                )
                context_ids, word_ids = np.divmod(pairs, vocab_size)
                shard_ids = (
                    np.append(shard_ids, 0)[context_ids] + self.word_shards[word_ids]
                ) % num_shards
            counts = np.bincount(ngram_ids[training_mask], minlength=len(shard_ids))
            sort_keys = (3 * shard_ids + np.minimum(counts, 2)).astype(
                np.min_scalar_type(3 * num_shards)
            )
            request_order = np.argsort(sort_keys, kind="stable")
            yield Ngrams(
                _invert_permutation(request_order)[ngram_ids],
                shard_ids[request_order],
                counts[request_order],
            )


@dataclass(frozen=True)
class CountedChunk:
    """A chunk with its corpus-wide n-gram counts and statistics.

    For the n-gram ending at token i, `grams[n - 1][i]` is its chunk-local ID and
    `counts[n - 1][i]` is its training count. `facts` contains `train_tokens`, `train_types` and the
    scalar values passed to `CountedCorpus.map`.
    """

    chunk: Chunk
    grams: list[np.ndarray]
    counts: list[np.ndarray]
    facts: dict


class CountedCorpus:
    """Query plan that counts the n-grams in `docs` (`doc_id`, `text`, `training`).

    Results of `map` used in the same query reuse the shuffles that compute the counts.
    """

    def __init__(self, docs: DataFrame, order: int, chunk_bytes: int) -> None:
        (total_bytes,) = docs.agg(F.sum(F.octet_length("text") + 1)).first()
        num_shards = math.ceil((total_bytes or 1) / chunk_bytes)
        # Sort so that a recomputed task produces the same chunk boundaries.
        sorted_docs = docs.sortWithinPartitions(
            "doc_id", "text", "training"
        ).withColumn("place", F.monotonically_increasing_id())
        requests = sorted_docs.mapInArrow(
            partial(_build_count_requests, order, num_shards, chunk_bytes),
            f"{_RESPONSE_SCHEMA}, keys binary",
        ).groupBy("n", "shard")
        packed = sorted_docs.mapInArrow(
            partial(_pack_chunks, num_shards, chunk_bytes), _CHUNK_SCHEMA
        )
        self._counted = partial(_counted, order, num_shards)
        self._chunks = packed.repartition("chunk")
        self._replies = requests.applyInArrow(_build_count_responses, _RESPONSE_SCHEMA)
        self._totals = requests.applyInArrow(
            _word_totals, "tokens long, types long"
        ).selectExpr("struct(sum(tokens) AS train_tokens, sum(types) AS train_types)")

    def map(
        self,
        func: Callable[[CountedChunk], pa.Table],
        schema: str,
        **scalar_dfs: DataFrame,
    ) -> DataFrame:
        """Apply `func` to each chunk. Each of `scalar_dfs` must hold a single small value."""
        build_counted_chunk = self._counted

        def process_chunk(packed: pa.Table, responses: pa.Table) -> pa.Table:
            return func(build_counted_chunk(packed, responses))

        scalar_cols = {
            name: df.scalar()
            for name, df in {**scalar_dfs, "totals": self._totals}.items()
        }
        chunks = self._chunks.withColumns(scalar_cols).groupBy("chunk")
        return chunks.cogroup(self._replies.groupBy("chunk")).applyInArrow(
            process_chunk, schema
        )


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(permutation), np.int32)
    inverse[permutation] = np.arange(len(permutation), dtype=np.int32)
    return inverse


def _chunks(
    batches: Batches, num_shards: int, chunk_bytes: int
) -> Iterator[tuple[int, Chunk, np.ndarray]]:
    """Tokenize `batches` into chunks, yielding (chunk ID, chunk, vocabulary hashes)."""
    for batch in rebatch_by_size(batches, "text", chunk_bytes):
        hashes, lengths = [], []
        for sub_batch in rebatch_by_size([batch], "text", 1 << 18):
            words = split_on_spaces(pc.ascii_lower(sub_batch["text"]))
            hashes.append(
                mix64(np.insert(words.hashes(), np.cumsum(words.counts), _END_OF_TEXT))
            )
            lengths.append(words.counts + 1)
        encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
        frequency_order = np.argsort(
            -np.bincount(to_numpy(encoded.indices)), kind="stable"
        )
        vocabulary = to_numpy(encoded.dictionary)[frequency_order]
        chunk = Chunk(
            doc_ids=batch["doc_id"],
            training=to_numpy(batch["training"]),
            lengths=np.concatenate(lengths),
            tokens=_invert_permutation(frequency_order)[
                to_numpy(encoded.indices)
            ].astype(np.int64),
            word_shards=(vocabulary % num_shards).astype(np.int64),
        )
        yield batch["place"][0].as_py(), chunk, vocabulary


def _compress_ints(values: np.ndarray) -> bytes:
    """Zstd-compress mostly small integers as one byte each, then byte planes of overflow values."""
    overflow = values[values >= _OVERFLOW_MARKER].astype("<u4")
    planes = [
        np.minimum(values, _OVERFLOW_MARKER).astype(np.uint8),
        *overflow.view(np.uint8).reshape(-1, 4).T,
    ]
    header = struct.pack(_SIZE_HEADER_FORMAT, len(values), len(overflow))
    return header + pa.compress(np.concatenate(planes), "zstd", asbytes=True)


def _decompress_ints(compressed: bytes) -> np.ndarray:
    num_values, num_overflow = struct.unpack_from(_SIZE_HEADER_FORMAT, compressed)
    planes = pa.decompress(
        compressed[struct.calcsize(_SIZE_HEADER_FORMAT) :],
        num_values + 4 * num_overflow,
        "zstd",
    )
    data = np.frombuffer(planes, np.uint8)
    values = data[:num_values].astype(np.int64)
    values[values == _OVERFLOW_MARKER] = (
        data[num_values:].reshape(4, num_overflow).T.ravel().view("<u4")
    )
    return values


def _pack_chunks(num_shards: int, chunk_bytes: int, batches: Batches) -> Batches:
    """Serialize each chunk to a single row."""
    for chunk_id, chunk, _ in _chunks(batches, num_shards, chunk_bytes):
        num_docs = np.array([len(chunk.lengths)])
        yield pa.record_batch(
            {
                "chunk": [chunk_id],
                "doc_ids": to_list_array(chunk.doc_ids, num_docs),
                "training": to_list_array(chunk.training, num_docs),
                "lengths": to_list_array(chunk.lengths, num_docs),
                "tokens": [_compress_ints(chunk.tokens)],
                "word_shards": [_compress_ints(chunk.word_shards)],
            }
        )


def _unpack_chunk(row: dict) -> Chunk:
    """Deserialize a chunk written by `_pack_chunks`, popping its fields from `row`."""
    return Chunk(
        doc_ids=pa.array(row.pop("doc_ids"), pa.int64()),
        training=np.array(row.pop("training")),
        lengths=np.array(row.pop("lengths")),
        tokens=_decompress_ints(row.pop("tokens")),
        word_shards=_decompress_ints(row.pop("word_shards")),
    )


def _encode_counts(counts: np.ndarray, row_lengths: np.ndarray) -> dict[str, pa.Array]:
    is_overflow = counts >= _OVERFLOW_MARKER
    return {
        "small": to_binary_array(
            np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8), row_lengths
        ),
        "large": to_list_array(counts[is_overflow], row_sums(is_overflow, row_lengths)),
    }


def _decode_counts(table: pa.Table) -> np.ndarray:
    counts = get_value_bytes(table["small"].combine_chunks()).astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = to_numpy(pc.list_flatten(table["large"]))
    return counts


def _build_count_requests(
    order: int, num_shards: int, chunk_bytes: int, batches: Batches
) -> Batches:
    """Yield one row per (chunk, n, shard) with n-gram keys and chunk-local training counts."""
    for chunk_id, chunk, vocabulary in _chunks(batches, num_shards, chunk_bytes):
        hashes = ngram_hashes(vocabulary[chunk.tokens], chunk.lengths, order)
        for n, ngrams in enumerate(chunk.ngrams(order, num_shards), 1):
            shard_starts = np.flatnonzero(run_starts(ngrams.shards))
            shard_ids = ngrams.shards[shard_starts]
            keys_per_shard = np.diff(shard_starts, append=len(ngrams.shards))
            distinct_hashes = np.empty(len(ngrams.shards), "<u8")
            distinct_hashes[ngrams.of_token] = next(hashes)
            key_width = _WORD_KEY_BYTES if n == 1 else _NGRAM_KEY_BYTES
            keys = distinct_hashes.view(np.uint8).reshape(-1, 8)[:, :key_width]
            yield pa.record_batch(
                {
                    "chunk": np.full(len(shard_ids), chunk_id),
                    "n": np.full(len(shard_ids), n, np.int32),
                    "shard": shard_ids.astype(np.int32),
                    **_encode_counts(ngrams.training_counts, keys_per_shard),
                    "keys": to_binary_array(keys, keys_per_shard * key_width),
                }
            )


def _sum_counts_by_key(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's total count per distinct key, and each entry's index into those totals."""
    counts = _decode_counts(requests)
    key_bytes = get_value_bytes(requests["keys"].combine_chunks()).reshape(
        len(counts), -1
    )
    padded_keys = np.zeros((len(counts), 8), np.uint8)
    padded_keys[:, : key_bytes.shape[1]] = key_bytes
    distinct_keys, key_indices = np.unique(
        padded_keys.view(np.uint64)[:, 0], return_inverse=True
    )
    totals = np.zeros(len(distinct_keys), np.int64)
    np.add.at(totals, key_indices, counts)
    return totals, key_indices


def _build_count_responses(requests: pa.Table) -> pa.Table:
    totals, key_indices = _sum_counts_by_key(requests)
    routing_cols = {name: requests[name] for name in ("chunk", "n", "shard")}
    row_lengths = get_lengths(requests["small"].combine_chunks())
    return pa.table(routing_cols | _encode_counts(totals[key_indices], row_lengths))


def _word_totals(requests: pa.Table) -> pa.Table:
    """Count the training tokens and types in a unigram shard.

    Higher-order shards return zeros, because filtering them out first would prevent shuffle reuse.
    """
    totals = (
        _sum_counts_by_key(requests)[0]
        if requests["n"][0].as_py() == 1
        else np.zeros(0, np.int64)
    )
    return pa.table(
        {"tokens": [int(totals.sum())], "types": [np.count_nonzero(totals)]}
    )


def _counted(
    order: int, num_shards: int, packed: pa.Table, responses: pa.Table
) -> CountedChunk:
    (row,) = packed.drop_columns("chunk").to_pylist()
    chunk = _unpack_chunk(row)
    ngram_ids, counts = [], []
    for n, ngrams in enumerate(chunk.ngrams(order, num_shards), 1):
        totals = _decode_counts(
            responses.filter(pc.equal(responses["n"], n)).sort_by("shard")
        )
        if len(totals) != len(ngrams.shards):
            raise RuntimeError(
                "the documents changed between two scans; store them first"
            )
        ngram_ids.append(ngrams.of_token)
        counts.append(totals[ngrams.of_token])
    return CountedChunk(chunk, ngram_ids, counts, row.pop("totals") | row)
