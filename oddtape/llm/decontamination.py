"""Detect benchmark items in documents, even when their numbers, names and units were changed.

Every text is tokenized twice: literally, and as a template in which numbers, names and units are
typed placeholders (slots). Sliding windows of both forms are hashed and joined with the
benchmark's. Windows that match an item at the same document offset form an alignment, which counts
only if its slots are consistent: each value in the item maps to a single replacement, and distinct
names stay distinct. Text with the same wording but different relations between its entities is
therefore not flagged.

A size-bounded Bloom filter prefilters document windows, so only likely matches reach the join.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddtape.execution.sizing import (
    CheckpointResult,
    broadcast_if_small,
    prepare_lookup_table,
    checkpoint_with_metrics,
)
from oddtape.functions.expressions import aggregate_by
from oddtape.llm.batches import (
    Batches,
    get_value_bytes,
    to_list_array,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    rebatch_by_size,
    to_numpy,
)
from oddtape.llm.corpus import select_texts, sanitize_text, exclude_doc_ids
from oddtape.llm.word_lists import (
    GIVEN_NAMES,
    NUMBER_WORDS,
    SENTENCE_OPENERS,
    UNITS,
    UNITS_AFTER_NUMBERS,
)
from oddtape.llm.words import (
    is_digit,
    is_letter,
    mix64,
    ngram_hashes,
    split_runs,
    string_hashes,
)

_WORD, _NUMBER, _NAME, _UNIT = range(4)
# Shorter items would cause false positives in clean text, so they must match the whole document.
_MIN_WORDS = 4
_BATCH_BYTES = 1 << 20
# A window sets one bit for each of these shifts of its hash, in one of at most 2^21 64-bit blocks.
_BLOOM_SHIFTS = (40, 46, 52, 58)
_BLOOM_MAX_BITS = 21
_WINDOWS_SCHEMA = (
    "id long, templated boolean, n_words long, start long, hash long, "
    "slots array<tinyint>, values array<long>"
)


@dataclass(frozen=True)
class MatchSettings:
    """Matching windows of `window_words` words must cover `min_words` of an item, or all of it."""

    window_words: int = 8
    min_words: int = 13


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Find the benchmark items (`item_id`, `text`) that each document fully or partly contains.

    Returns one row per document and item: `doc_id`, `item_id`, `matched_words` and
    `reparameterised` (matched only as a template). Case, punctuation and whitespace are ignored,
    and long texts are not truncated.

    Null texts and texts without words match nothing. An item of up to three words matches only a
    document of exactly those words. Rows that share an id count as one document or item, and
    documents with a null id are skipped. Other columns are ignored. The result is empty if either
    input is empty.
    """
    items = benchmark.select(
        F.col("item_id").cast("long").alias("id"), sanitize_text().alias("text")
    )
    widest = settings.window_words
    item_windows = checkpoint_with_metrics(
        items.distinct().mapInArrow(
            partial(_extract_windows, widest, {widest}, None), _WINDOWS_SCHEMA
        ),
        "collect_set(size(slots)) AS widths",
    )
    widths = {
        width
        for width in item_windows.metrics["widths"]
        if width >= min(_MIN_WORDS, widest)
    }
    prefilter = partial(_bloom_might_contain, _build_bloom_filter(item_windows))
    documents = (
        select_texts(docs)
        .filter("doc_id IS NOT NULL")
        .withColumnRenamed("doc_id", "id")
    )
    doc_windows = documents.mapInArrow(
        partial(_extract_windows, widest, widths, prefilter), _WINDOWS_SCHEMA
    ).selectExpr(
        "id AS doc_id",
        "templated",
        "start AS found_at",
        "hash",
        "values AS replacements",
    )
    aligned_words = (
        doc_windows.join(
            broadcast_if_small(item_windows.rows, item_windows.count * widest),
            ["templated", "hash"],
        )
        .selectExpr(
            "doc_id",
            "id AS item_id",
            "templated",
            "n_words",
            "start",
            "found_at - start AS shift",
            "posexplode(arrays_zip(slots, values, replacements)) AS (place, word)",
        )
        .selectExpr(
            "doc_id",
            "item_id",
            "templated",
            "n_words",
            "shift",
            "start + place AS place",
            "word.*",
        )
        .distinct()
    )
    return _compute_item_coverage(aligned_words, settings.min_words)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best `find_leaks` match for every row.

    The best match has the most matched words, with ties broken by the smallest `item_id`.
    """
    best_matches = aggregate_by(
        find_leaks(docs, benchmark, settings),
        ["doc_id"],
        "count(1) AS n_items",
        "min(struct(-matched_words AS lacking, item_id, reparameterised)) AS best",
    )
    doc_matches = (
        select_texts(docs).select("doc_id").join(best_matches, "doc_id", "left")
    )
    return doc_matches.selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(-best.lacking, 0) AS matched_words",
        "coalesce(best.reparameterised, false) AS reparameterised",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop all rows whose id is reported by `find_leaks`. Rows with a null id are kept."""
    return exclude_doc_ids(
        docs,
        prepare_lookup_table(find_leaks(docs, benchmark, settings).select("doc_id")),
    )


def _compute_item_coverage(aligned_words: DataFrame, min_words: int) -> DataFrame:
    """Count the item words covered by slot-consistent alignments, and drop low-coverage matches."""
    match_keys = ["doc_id", "item_id", "templated", "n_words"]
    alignments = aggregate_by(
        aligned_words,
        [*match_keys, "shift"],
        "collect_set(place) AS places",
        *(
            f"size(collect_set({expression}) FILTER (WHERE {condition})) AS {alias}"
            for alias, expression, condition in (
                ("old_values", "values", f"slots != {_WORD}"),
                ("changes", "xxhash64(values, replacements)", f"slots != {_WORD}"),
                ("old_names", "values", f"slots = {_NAME}"),
                ("new_names", "replacements", f"slots = {_NAME}"),
            )
        ),
    )
    consistent = alignments.filter("old_values = changes AND old_names = new_names")
    coverage = aggregate_by(
        consistent.select(*match_keys, F.explode("places").alias("place")),
        match_keys,
        "bigint(size(collect_set(place))) AS words",
    )
    return aggregate_by(
        coverage.filter(f"words >= least(n_words, {min_words})"),
        ["doc_id", "item_id"],
        "max(words) AS matched_words",
        "bool_and(templated) AS reparameterised",
    )


def _build_bloom_filter(item_windows: CheckpointResult) -> np.ndarray:
    """Build a blocked Bloom filter of window hashes. If saturated, more windows reach the join."""
    n_blocks = 1 << min(item_windows.count.bit_length() + 1, _BLOOM_MAX_BITS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(hash >>> {shift} & 63))" for shift in _BLOOM_SHIFTS
    )
    indexed_windows = item_windows.rows.withColumn(
        "place", F.expr(f"hash & {n_blocks - 1}")
    )
    block_masks = aggregate_by(
        indexed_windows, ["place"], f"bit_or({mask_sql}) AS bits"
    ).toArrow()
    blocks = np.zeros(n_blocks, np.int64)
    blocks[to_numpy(block_masks["place"])] = to_numpy(block_masks["bits"])
    return blocks


def _bloom_might_contain(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    block_bits = blocks[hashes & (len(blocks) - 1)]
    return np.all(
        [block_bits >> (hashes >> shift & 63) & 1 for shift in _BLOOM_SHIFTS], axis=0
    )


def _tokenize_literal_and_template(
    strings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (slot types, value hashes, words per text) for the literal form, then the template."""
    data = get_value_bytes(strings)
    digits = is_digit(data)
    digits[1:-1] |= (
        digits[:-2] & digits[2:] & np.isin(data[1:-1], list(b".,"), kind="sort")
    )
    words = split_runs(strings, is_letter(data) + 2 * digits.view(np.uint8))
    vocabulary, word_ids = words.dictionary()
    lowered = pc.utf8_lower(vocabulary)
    # Upper-casing turns "ß" into "SS", and lower-casing does not undo that.
    values = string_hashes(pc.replace_substring(lowered, "ß", "ss"))[word_ids]
    yield np.zeros(len(values), np.int8), values, words.counts

    def is_in(word_list: list[str]) -> np.ndarray:
        return to_numpy(pc.is_in(lowered, pa.array(word_list)))

    is_capitalised = to_numpy(pc.utf8_is_title(vocabulary)) & ~to_numpy(
        pc.utf8_is_upper(vocabulary)
    )
    is_unit = is_in([*UNITS, *(f"{unit}s" for unit in UNITS)])
    is_name = is_in(GIVEN_NAMES) | (is_capitalised & ~is_in(SENTENCE_OPENERS))
    slot_types = np.select(
        [is_in(NUMBER_WORDS), is_unit, is_name], [_NUMBER, _UNIT, _NAME]
    )
    slots = slot_types.astype(np.int8)[word_ids]
    slots[digits[words.starts]] = _NUMBER
    has_previous = concat_ranges(0, words.counts) > 0
    slots[
        has_previous
        & (np.roll(slots, 1) == _NUMBER)
        & is_in(UNITS_AFTER_NUMBERS)[word_ids]
    ] = _UNIT

    # Merge multi-word values such as "Mary Ann" or "twenty-five" into a single slot.
    adjacent = has_previous & (
        words.starts == np.roll(words.starts + words.widths, 1) + 1
    )
    joined = adjacent & np.isin(data[words.starts - 1], list(b" -"))
    is_slot_start = ~(joined & (slots != _WORD) & (slots == np.roll(slots, 1)))
    slot_lengths = np.diff(np.flatnonzero(is_slot_start), append=len(is_slot_start))
    yield slots[is_slot_start], row_sums(values, slot_lengths), row_sums(
        is_slot_start, words.counts
    )


def _extract_windows(
    widest: int,
    widths: set[int],
    prefilter: Callable[[np.ndarray], np.ndarray] | None,
    batches: Batches,
) -> Batches:
    """Yield sliding windows of the given `widths`, and whole texts of at most `widest` words.

    A template window needs at least as many plain words as placeholders.
    """
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        for templated, (slots, values, counts) in enumerate(
            _tokenize_literal_and_template(batch["text"])
        ):
            rows = lengths_to_row_indices(counts)
            positions = concat_ranges(0, counts)
            canonical = np.where(
                slots == _WORD, values, mix64(np.arange(4, dtype=np.uint64))[slots]
            )
            for width, ngrams in enumerate(ngram_hashes(canonical, counts, widest), 1):
                whole_text_ends = (np.cumsum(counts) - 1)[counts == width]
                ends = (
                    np.flatnonzero(positions >= width - 1)
                    if width in widths
                    else whole_text_ends
                )
                hashes = ngrams.view(np.int64)
                ends = ends[prefilter(hashes[ends])] if prefilter else ends
                spans = ends[:, None] + np.arange(1 - width, 1)
                spans = spans[2 * np.count_nonzero(slots[spans], axis=1) <= width]
                if len(spans):
                    starts = spans[:, 0]
                    sizes = np.full(len(spans), width)
                    yield pa.record_batch(
                        {
                            "id": batch["id"].take(rows[starts]),
                            "templated": np.full(len(spans), bool(templated)),
                            "n_words": counts[rows[starts]],
                            "start": positions[starts],
                            "hash": hashes[spans[:, -1]],
                            "slots": to_list_array(slots[spans].ravel(), sizes),
                            "values": to_list_array(
                                values[spans].ravel().view(np.int64), sizes
                            ),
                        }
                    )
