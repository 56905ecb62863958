"""Join a large table against a set of keys without shuffling the whole table.

When the key set is too large to broadcast, it is encoded as a Bloom filter: a table of 64-bit words
that stays within the broadcast limit. Only rows that pass the filter reach the exact join. A
saturated filter yields more false positives but never changes the result.

The exact joins are inner and outer joins because Spark would push a semi or anti join below the
filter.
"""

from collections.abc import Sequence
from math import ceil, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddtape.execution.sizing import CheckpointResult, get_broadcast_limit
from oddtape.functions.expressions import comma_separated, aggregate_by

# Four keys per word and four bits set per key give a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def with_keys(
    rows: DataFrame, lookup: CheckpointResult, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose `keys` occur in `lookup` (a semi join)."""
    keys_df = lookup.rows.select(*keys)
    if lookup.is_small:
        return rows.join(F.broadcast(keys_df), list(keys), "left_semi")
    candidates_df, _ = _split_by_bloom_filter(rows, lookup, keys)
    return candidates_df.join(keys_df.distinct(), list(keys))


def without_keys(
    rows: DataFrame, lookup: CheckpointResult, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose `keys` do not occur in `lookup` (an anti join)."""
    if lookup.is_small:
        return rows.join(
            F.broadcast(lookup.rows.select(*keys)), list(keys), "left_anti"
        )
    candidates_df, unmatched_df = _split_by_bloom_filter(rows, lookup, keys)
    joined_df = candidates_df.join(
        lookup.rows.selectExpr(*keys, "true AS _found"), list(keys), "left"
    )
    return joined_df.filter("_found IS NULL").drop("_found").unionByName(unmatched_df)


def with_columns_of(
    rows: DataFrame, lookup: CheckpointResult, keys: Sequence[str]
) -> DataFrame:
    """Left join `rows` to `lookup` on `keys`. The added columns are null for unmatched rows."""
    if lookup.is_small:
        return rows.join(F.broadcast(lookup.rows), list(keys), "left")
    candidates_df, unmatched_df = _split_by_bloom_filter(rows, lookup, keys)
    joined_df = candidates_df.join(lookup.rows, list(keys), "left")
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def _split_by_bloom_filter(
    rows: DataFrame, lookup: CheckpointResult, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against `lookup`.

    The join keys must have the same types on both sides.
    """
    num_words = min(
        ceil(lookup.count / _KEYS_PER_WORD), get_broadcast_limit(rows.sparkSession)
    )
    num_hashes = min(
        round(64 * num_words / max(lookup.count, 1) * log(2)), _BITS_PER_KEY
    )
    if num_hashes < 1:
        return rows, rows.limit(0)
    hash_expr = f"xxhash64({comma_separated(keys)}) AS _hash"
    word_index_expr = f"pmod(shiftright(_hash, {6 * num_hashes}), {num_words}) AS _word"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
        for n in range(num_hashes)
    )
    hashed_keys_df = lookup.rows.selectExpr(hash_expr).selectExpr("*", word_index_expr)
    bloom_df = aggregate_by(hashed_keys_df, ["_word"], f"bit_or({mask}) AS _bits")
    probe_df = rows.selectExpr("*", hash_expr).selectExpr("*", word_index_expr)
    probe_df = probe_df.join(F.broadcast(bloom_df), "_word", "left")
    might_match = F.expr(f"(({mask}) & ~coalesce(_bits, 0L)) = 0")
    return probe_df.filter(might_match).select(rows.columns), probe_df.filter(
        ~might_match
    ).select(rows.columns)
