"""BPE encoding using a pair occurrence index, and decoding.

Each task concatenates the distinct pieces from several megabytes of its partition and indexes the
positions of every mergeable pair. Merges are applied in ascending rank order, each to all of its
positions at once, and only the pairs adjacent to a merge are reindexed. Neither encoding nor
decoding requires a shuffle.
"""

import heapq
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from oddtape.llm.batches import (
    Batches,
    to_binary_array,
    get_value_bytes,
    get_lengths,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_starts,
    rebatch_by_size,
    to_numpy,
)
from oddtape.llm.corpus import select_texts, sanitize_text
from oddtape.llm.vocabulary import (
    CHAR_TO_BYTE,
    FIRST_ADDED_CODE_POINT,
    Vocabulary,
    split_segments,
)

_ENCODE_BATCH_BYTES = 4 << 20
_LIST_CHUNK_SIZE = 1 << 18
_DECODE_BATCH_SIZE = 1 << 19
_NONE = -1


def encode(docs: DataFrame, vocabulary: Vocabulary, packed: bool = False) -> DataFrame:
    """Tokenize each text into `doc_id`, `n_tokens` and `ids`, without adding special tokens.

    `ids` is an array, or a binary of little-endian unsigned 32-bit integers if `packed` is set.
    Added tokens found in the text map to their ids. Overlapping identical pairs merge leftmost
    first. Null or empty texts have no ids, and long texts are not truncated. Returns one row per
    input row, including duplicates and rows with a null id; other columns are ignored.
    """
    schema = f"doc_id long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return select_texts(docs).mapInArrow(
        partial(_encode_batches, vocabulary, packed), schema
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `ids` and the decoded `text`, for array or packed ids from `encode`.

    Added tokens are kept. If the vocabulary has no decoder, tokens are joined with spaces. Null
    and unknown ids are skipped, rows without ids decode to an empty string, and invalid UTF-8
    becomes U+FFFD. Returns one row per input row; other columns are ignored.
    """
    ids_df = encoded.select("doc_id", "ids")
    schema = f"{ids_df.schema.toDDL()}, text binary"
    decoded = ids_df.mapInArrow(
        partial(_decode_batches, *_build_decode_table(vocabulary)), schema
    )
    return decoded.withColumn("text", sanitize_text())


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return packed `encode` output plus the decoded `text`, using one Python worker, not two."""
    decode_args = _build_decode_table(vocabulary)

    def round_trip(batches: Batches) -> Batches:
        return _decode_batches(*decode_args, _encode_batches(vocabulary, True, batches))

    schema = "doc_id long, n_tokens long, ids binary, text binary"
    return (
        select_texts(docs)
        .mapInArrow(round_trip, schema)
        .withColumn("text", sanitize_text())
    )


class PairIndex:
    """Stores pieces as linked lists of symbols and indexes mergeable pair positions by rank."""

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, merges: np.ndarray
    ) -> None:
        keys = merges[:, 0] << 32 | merges[:, 1]
        self._merges = merges
        self._ranks = np.append(np.argsort(keys), _NONE).astype(np.int32)
        self._keys = np.append(np.sort(keys), np.iinfo(np.int64).max)

        # Both ends of every piece link to an empty sentinel position after the last symbol.
        sentinel = len(symbols)
        offsets = lengths_to_offsets(lengths)
        positions = np.arange(sentinel + 1, dtype=np.int32)
        self._symbols = np.append(symbols, _NONE).astype(np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._before[offsets] = self._after[offsets - 1] = sentinel

        self._rank_at = np.full(sentinel + 1, _NONE, np.int32)
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        for start in range(0, sentinel, _LIST_CHUNK_SIZE):
            self._list_pairs(positions[start : start + _LIST_CHUNK_SIZE])

    def merged(self) -> np.ndarray:
        """Apply all merges and return the symbols, with -1 at positions removed by a merge."""
        while self._active:
            self._apply(heapq.heappop(self._active))
        return self._symbols[:-1]

    def _list_pairs(self, positions: np.ndarray) -> None:
        """Index the pairs that start at `positions` by merge rank."""
        keys = self._symbols[positions].astype(np.int64) << 32
        keys |= self._symbols[self._after[positions]]
        indices = np.searchsorted(self._keys, keys)
        ranks = np.where(self._keys[indices] == keys, self._ranks[indices], _NONE)
        self._rank_at[positions] = ranks
        mergeable = np.flatnonzero(ranks != _NONE)
        order = mergeable[np.argsort(ranks[mergeable])]
        positions, ranks = positions[order], ranks[order]
        for start, stop in pairwise(
            [*np.flatnonzero(run_starts(ranks)).tolist(), len(ranks)]
        ):
            rank = int(ranks[start])
            if rank not in self._occurrences:
                heapq.heappush(self._active, rank)
            self._occurrences.setdefault(rank, []).append(positions[start:stop])

    def _apply(self, rank: int) -> None:
        left, right, merged = self._merges[rank]
        positions = np.concatenate(self._occurrences.pop(rank))
        positions = positions[self._rank_at[positions] == rank]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        removed = self._after[positions]
        following = self._after[removed]
        self._symbols[positions] = merged
        self._symbols[removed] = self._rank_at[removed] = _NONE
        self._after[positions], self._before[following] = following, positions
        preceding = self._before[positions]
        self._list_pairs(
            np.concatenate([positions, preceding[self._symbols[preceding] != merged]])
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical symbols, starting from the left."""
        starts = np.flatnonzero(
            np.append(True, self._after[positions[:-1]] != positions[1:])
        )
        return positions[
            concat_ranges(0, np.diff(starts, append=len(positions))) % 2 == 0
        ]


def _encode_pieces(vocabulary: Vocabulary, pieces: list[str]) -> pa.Array:
    char_ids, word_end_ids = np.zeros(
        (2, FIRST_ADDED_CODE_POINT + len(vocabulary.added)), np.int32
    )
    for char in CHAR_TO_BYTE:
        char_ids[ord(char)] = vocabulary.ids[char]
        word_end_ids[ord(char)] = vocabulary.ids[char + vocabulary.word_end]
    word_end_ids[FIRST_ADDED_CODE_POINT:] = list(vocabulary.added.values())

    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
    symbols = char_ids[code_points]
    ends = np.cumsum(lengths) - 1
    symbols[ends] = word_end_ids[code_points[ends]]
    symbols = PairIndex(symbols, lengths, vocabulary.merges).merged()
    return to_list_array(symbols[symbols != _NONE], row_sums(symbols != _NONE, lengths))


def _encode_segments(vocabulary: Vocabulary, segments: list[str]) -> pa.Array:
    piece_to_index: dict[str, int] = {}
    indices, counts = [], []
    for segment in segments:
        pieces = vocabulary.pieces(segment)
        indices += [
            piece_to_index.setdefault(piece, len(piece_to_index)) for piece in pieces
        ]
        counts.append(len(pieces))
    encoded = _encode_pieces(vocabulary, list(piece_to_index))
    return _concat_lists(
        encoded, np.array(indices, np.int64), np.array(counts, np.int64)
    )


def _concat_lists(lists: pa.Array, indices: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Concatenate the next `counts[i]` lists of `lists[indices]` into output row i."""
    return to_list_array(
        lists.take(indices).flatten(), row_sums(get_lengths(lists)[indices], counts)
    )


def _encode_batches(vocabulary: Vocabulary, packed: bool, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "text", _ENCODE_BATCH_BYTES):
        segments, indices, counts = split_segments(batch["text"])
        ids = _concat_lists(_encode_segments(vocabulary, segments), indices, counts)
        lengths = get_lengths(ids)
        if packed:
            ids = to_binary_array(to_numpy(ids.flatten()).astype("<u4"), lengths)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_tokens": lengths, "ids": ids}
        )


def _build_decode_table(vocabulary: Vocabulary) -> tuple[pa.Array, bytes]:
    """Return the id-to-bytes lookup table and the token separator.

    Unused ids and one extra entry after the highest id are null.
    """
    token_to_id = vocabulary.ids | vocabulary.added
    decode_table = [None] * (max(token_to_id.values()) + 2)
    for token, token_id in token_to_id.items():
        is_byte_level = vocabulary.decodes_bytes and all(
            char in CHAR_TO_BYTE for char in token
        )
        decode_table[token_id] = (
            bytes(map(CHAR_TO_BYTE.get, token)) if is_byte_level else token.encode()
        )
    return pa.array(decode_table, pa.binary()), (
        b"" if vocabulary.decodes_bytes else b" "
    )


def _decode_batches(
    decode_table: pa.Array, separator: bytes, batches: Batches
) -> Batches:
    unknown_id = len(decode_table) - 1
    for batch in rebatch_by_size(batches, "ids", _DECODE_BATCH_SIZE):
        column = batch["ids"]
        lengths = get_lengths(batch["ids"])
        if pa.types.is_list(column.type):
            ids = to_numpy(column.flatten().fill_null(_NONE))
        elif (lengths % 4).any():
            raise ValueError("packed ids must be whole 32-bit integers")
        else:
            ids = get_value_bytes(column).view("<u4")
            lengths = lengths // 4
        tokens = decode_table.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        known_tokens = to_list_array(
            tokens.drop_null(), row_sums(to_numpy(tokens.is_valid()), lengths)
        )
        yield batch.append_column(
            "text", pc.binary_join(known_tokens, pa.scalar(separator))
        )
