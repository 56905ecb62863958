"""Exact token counts for every prefix of a text, computed by dynamic programming.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning
it encodes to the same two tokens in isolation (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). So of all tokens that end at a position, exactly one is compatible with the
last token of the preceding prefix, and the count at that position is that prefix's count plus one.
This requires neither encoding the text nor a shuffle.

A longer prefix can have fewer tokens than a shorter one, so truncating an encoding at its n-th
token does not give the longest prefix within a budget. The table of prefix counts does.
"""

import math
from array import array
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddtape.llm.batches import (
    Batches,
    get_value_bytes,
    get_lengths,
    to_list_array,
    lengths_to_offsets,
    row_sums,
    rebatch_by_size,
    slice_by_cost,
    to_numpy,
)
from oddtape.llm.corpus import select_texts
from oddtape.llm.vocabulary import (
    CHAR_TO_BYTE,
    FIRST_ADDED_CODE_POINT,
    Vocabulary,
    split_segments,
)

_SEGMENT_BATCH_BYTES = 16 << 20
_PREFIX_TABLE_BATCH_BYTES = 1 << 20
_PAIR_CACHE_SIZE = 500_000


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, budget: int, keep_table: bool = False
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens`, `over_limit` (exceeds `budget`) and `fitting_chars`.

    `fitting_chars` is the length in code points of the longest prefix within the budget. With
    `keep_table`, `prefix_tokens` holds the count after each code point, for `tokens_in_prefix`
    and `longest_prefix_within`. The string of an added token counts as one token.

    Null or empty texts get zero counts, and long texts are not truncated. Each input row produces
    one output row, including duplicates and rows with a null id. Other columns are ignored.
    """
    if not vocabulary.splits_plainly or vocabulary.word_end:
        raise ValueError(
            "prefix counts need byte-level BPE without a normalizer or word ends"
        )
    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"
    return select_texts(docs).mapInArrow(
        partial(_count_batches, PrefixCounter(vocabulary), budget, keep_table),
        schema + ", prefix_tokens array<int>" * keep_table,
    )


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column) -> Column:
    """Look up the token count of a text's first `n_chars` code points in `prefix_tokens`."""
    return F.coalesce(
        F.get(prefix_tokens, F.least(n_chars, F.size(prefix_tokens)).cast("int") - 1),
        F.lit(0),
    )


def longest_prefix_within(prefix_tokens: Column, budget: Column) -> Column:
    """Return the length in code points of the longest prefix with at most `budget` tokens."""
    valid_lengths = F.transform(
        prefix_tokens, lambda count, index: F.when(count <= budget, index + 1)
    )
    return F.coalesce(F.array_max(valid_lengths), F.lit(0))


class PrefixCounter:
    """Computes prefix token counts for one vocabulary by dynamic programming."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._rank_of: dict[int, int] = {}
        self._origin: dict[int, tuple[int, int, int]] = {}
        unreachable = set()
        for rank, (left, right, merged) in enumerate(vocabulary.merges.tolist()):
            if unreachable & {left, right} or not self._stay_apart(left, right):
                unreachable.add(merged)
            self._rank_of[left << 32 | right] = rank
            self._origin[merged] = rank, left, right
        self._tokens = {
            token: token_id
            for token, token_id in vocabulary.ids.items()
            if token_id not in unreachable
        }
        self._apart: dict[int, bool] = {}
        # Cache the most recent piece, with the last token and token count of each of its prefixes.
        self._piece = ""
        self._last = [-1]
        self._counts = [0]

    def segment_counts(self, segment: str) -> list[int]:
        """Count the tokens in each byte prefix of `segment`, exact at code point boundaries."""
        pieces = self._vocabulary.pieces(segment)
        if len(pieces) == 1 and segment.lstrip(" ").isalpha():
            return self._piece_counts(pieces[0])
        counts: list[int] = []
        prev_piece, prev_total, total = "", 0, 0
        for piece in pieces:
            start, piece_counts = len(counts), self._piece_counts(piece)
            counts += [total + count for count in piece_counts]
            for prefix in self._split_otherwise(prev_piece, piece):
                resplit_pieces = self._vocabulary.pieces(
                    self._text_of(prev_piece) + prefix
                )
                n_tokens = sum(
                    self._piece_counts(resplit)[-1] for resplit in resplit_pieces
                )
                counts[start + len(prefix.encode()) - 1] = prev_total + n_tokens
            prev_piece, prev_total, total = piece, total, total + piece_counts[-1]
        return counts

    def _split_otherwise(self, prev_piece: str, piece: str) -> list[str]:
        """Return the prefixes of `piece` that pre-tokenize differently at the end of a text.

        This affects incomplete contractions and added tokens, and the last character of a
        whitespace run, which would otherwise attach to the following word.
        """
        if piece[0] == "'" or ord(piece[0]) >= FIRST_ADDED_CODE_POINT:
            text = self._text_of(piece)
            if len(piece) <= len("'ll"):
                return [text[:end] for end in range(1, len(text))]
        elif (
            prev_piece and prev_piece[-1] > "~" and self._text_of(prev_piece).isspace()
        ):
            return [self._text_of(piece)[0]]
        return []

    def _text_of(self, piece: str) -> str:
        if piece and ord(piece[0]) >= FIRST_ADDED_CODE_POINT:
            return list(self._vocabulary.added)[ord(piece) - FIRST_ADDED_CODE_POINT]
        return bytes(map(CHAR_TO_BYTE.get, piece)).decode()

    def _piece_counts(self, piece: str) -> list[int]:
        """Return the count after each byte, reusing the prefix shared with the cached piece."""
        if len(piece) == 1:
            return [1] if piece <= "~" else [1] * len(self._text_of(piece).encode())
        common_prefix_len = 0
        for char, cached_char in zip(piece, self._piece):
            if char != cached_char:
                break
            common_prefix_len += 1
        self._piece = piece
        last_tokens = self._last
        counts = self._counts
        token_ids = self._tokens
        pair_cache = self._apart
        del last_tokens[common_prefix_len + 1 :], counts[common_prefix_len + 1 :]
        if len(pair_cache) > _PAIR_CACHE_SIZE:
            pair_cache.clear()
        for end in range(common_prefix_len + 1, len(piece) + 1):
            for start in range(end - 1, 0, -1):
                token = token_ids.get(piece[start:end])
                if token is not None:
                    pair_key = last_tokens[start] << 32 | token
                    is_compatible = pair_cache.get(pair_key)
                    if is_compatible is None:
                        is_compatible = pair_cache[pair_key] = self._stay_apart(
                            last_tokens[start], token
                        )
                    if is_compatible:
                        break
            else:
                start, token = 0, token_ids[piece[:end]]
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts[1:]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no BPE merge crosses the boundary while the two tokens are being built.

        Undo their merges in reverse order. No pair spanning the boundary may have a lower rank
        than the merge that consumed one of its tokens. Ties go to the leftmost pair.
        """
        min_rank, unmerged = math.inf, (-1, -1, -1)
        while self._rank_of.get(left << 32 | right, math.inf) >= min_rank:
            left_rank, _, left_tail = self._origin.get(left, unmerged)
            right_rank, right_head, _ = self._origin.get(right, unmerged)
            if left_rank > right_rank:
                min_rank, left = left_rank, left_tail
            elif right_rank >= 0:
                min_rank, right = right_rank + 1, right_head
            else:
                return True
        return False


def _segment_count_deltas(counter: PrefixCounter, segments: list[str]) -> pa.Array:
    """Return the change in token count at each byte of each segment."""
    order = sorted(range(len(segments)), key=segments.__getitem__)
    count_buffer = array("i")
    for index in order:
        count_buffer.fromlist(counter.segment_counts(segments[index]))
    lengths = get_lengths(pa.array(segments, pa.string()))[order]
    counts = np.array(count_buffer, np.int32)
    starts = lengths_to_offsets(lengths)[:-1]
    deltas = np.diff(counts, prepend=np.int32(0))
    deltas[starts] = counts[starts]
    return to_list_array(deltas, lengths).take(np.argsort(order))


def _prefix_tables(
    texts: pa.Array, deltas: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count after each code point, and each text's length in code points."""
    n_bytes = get_lengths(texts)
    running_totals = lengths_to_offsets(deltas)
    counts = running_totals[1:] - np.repeat(
        running_totals[lengths_to_offsets(n_bytes)[:-1]], n_bytes
    )
    is_char_end = np.roll(get_value_bytes(texts) & 0xC0 != 0x80, -1)
    return counts[is_char_end], row_sums(is_char_end, n_bytes)


def _count_batches(
    counter: PrefixCounter, budget: int, keep_table: bool, batches: Batches
) -> Batches:
    for batch in rebatch_by_size(batches, "text", _SEGMENT_BATCH_BYTES):
        segments, segment_indices, segments_per_text = split_segments(batch["text"])
        deltas = _segment_count_deltas(counter, segments)
        segment_offsets = lengths_to_offsets(segments_per_text)
        for chunk in slice_by_cost(
            get_lengths(batch["text"]), _PREFIX_TABLE_BATCH_BYTES
        ):
            rows = batch[chunk]
            chunk_indices = segment_indices[
                segment_offsets[chunk.start] : segment_offsets[chunk.stop]
            ]
            prefix_counts, n_chars = _prefix_tables(
                rows["text"], to_numpy(deltas.take(chunk_indices).flatten())
            )
            offsets = lengths_to_offsets(n_chars)
            n_tokens = np.append(0, prefix_counts)[offsets[1:]] * (n_chars > 0)
            valid_ends = np.append(0, np.flatnonzero(prefix_counts <= budget) + 1)
            last_valid_ends = valid_ends[
                np.searchsorted(valid_ends, offsets[1:], "right") - 1
            ]
            columns = {
                "doc_id": rows["doc_id"],
                "n_bytes": get_lengths(rows["text"]),
                "n_tokens": n_tokens,
                "over_limit": n_tokens > budget,
                "fitting_chars": np.maximum(last_valid_ends - offsets[:-1], 0),
            }
            if keep_table:
                columns["prefix_tokens"] = to_list_array(
                    prefix_counts.astype(np.int32), n_chars
                )
            yield pa.record_batch(columns)
