"""Locality-sensitive hashing (LSH) self-join shared by text and vector deduplication.

1. Collapse exact duplicates to their smallest id, keeping the number of copies.
2. Compare items in hot buckets with their group's centre. Those close to it form a clique, whose
   links are guaranteed without pairwise comparison.
3. Partition the items of each bucket into tiles. A large bucket is split into blocks, and each
   pair of blocks is a tile, so work per task is bounded regardless of skew. Tiles between two
   blocks of the bucket's largest clique are skipped.
4. Generate each tile's candidate pairs from signatures alone. A pair is assigned to the first
   hash table in which it collides, so it is examined once and needs no `distinct`.
5. Fetch content only for items in a candidate pair, and verify the pairs exactly in each tile.
6. Emit each item's link count and one connected item per tile, so pairs are never materialized
   as rows. Run connected components to get the final clusters.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddtape.execution.scratch import materialize
from oddtape.execution.sizing import broadcast_if_small
from oddtape.functions.expressions import comma_separated, aggregate_by
from oddtape.llm.batches import (
    Batches,
    get_value_bytes,
    get_lengths,
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    run_starts,
    slice_by_cost,
    to_numpy,
)
from oddtape.llm.cliques import Ball, find_cliques
from oddtape.llm.components import connected_components, union_sets

# Takes a batch and the left and right row indices of pairs, and returns which pairs pass.
PairPredicate = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]

_TILE_KEYS = ("bucket", "low_block", "high_block")
_BLOCK_BYTES = 2 << 20
_PAIRS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class SearchStrategy:
    """Configuration for candidate generation and verification.

    A signature consists of `tables` hash codes of `code_bytes` bytes each (at most eight).
    `prune` receives the sketch columns; `verify` and `ball` receive the content columns. A block
    holds about `block_rows` items, or fewer if their content exceeds 2 MB; a bucket with multiple
    blocks is hot. Items share a bucket only if their sketches match on the `within` columns.
    """

    tables: int
    code_bytes: int
    block_rows: int
    verify: PairPredicate
    ball: Ball
    prune: PairPredicate | None = None
    within: tuple[str, ...] = ()


def binomial_pmf(trials: int, success_prob: float) -> np.ndarray:
    """Return the probability of each number of successes, from 0 to `trials`."""
    pmf = np.ones(1)
    for _ in range(trials):
        pmf = np.convolve(pmf, [1 - success_prob, success_prob])
    return pmf


def find_similarity_components(
    sketches: DataFrame, contents: DataFrame, strategy: SearchStrategy
) -> DataFrame:
    """Return `id`, `n_links` and `component_id` for each distinct id in `sketches`.

    Both inputs have `id` and `version`, a content hash that breaks ties between duplicate ids.
    `sketches` also has `fingerprint` (equal for exact duplicates; null never matches),
    `signature` and `n_bytes`, the size of the content.
    """
    items = materialize(_deduplicate_by_key(sketches, "id", "version").drop("copies"))
    unique_items = materialize(
        _deduplicate_by_key(
            items.filter("fingerprint IS NOT NULL"), "fingerprint", "id"
        )
    )
    members = materialize(_members_of_shared_buckets(unique_items, strategy))
    cliques = find_cliques(
        _find_hot_bucket_items(members, unique_items, strategy), contents, strategy.ball
    )
    candidates = materialize(
        _generate_candidates(
            _assign_blocks(members, cliques, strategy), unique_items, strategy
        )
    )
    links = materialize(
        _find_verified_links(candidates, contents, strategy).unionByName(cliques)
    )

    roots = connected_components(links.select("id", "anchor"))
    link_counts = (
        links.groupBy("id").agg(F.sum("links").alias("links")).join(roots, "id", "left")
    )
    components = unique_items.join(link_counts, "id", "left").selectExpr(
        "fingerprint",
        "copies - 1 + coalesce(links, 0) AS links",
        "coalesce(root, id) AS root",
    )
    return items.join(components, "fingerprint", "left").selectExpr(
        "id", "coalesce(links, 0) AS n_links", "coalesce(root, id) AS component_id"
    )


def _deduplicate_by_key(rows: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep the first row per `key` by `order_col`, adding the key's row count as `copies`."""
    other_cols = [name for name in rows.columns if name not in (key, order_col)]
    return (
        rows.groupBy(key)
        .agg(
            F.min(F.struct(order_col, *other_cols)).alias("row"),
            F.count("*").alias("copies"),
        )
        .select(key, "row.*", "copies")
    )


def _members_of_shared_buckets(
    unique_items: DataFrame, strategy: SearchStrategy
) -> DataFrame:
    """Return one row per item and hash table with bucket totals, excluding singleton buckets."""
    code_expr = f"substring(signature, table * {strategy.code_bytes} + 1, {strategy.code_bytes})"
    members = unique_items.selectExpr(
        "id",
        "signature",
        *strategy.within,
        f"greatest(n_bytes DIV {_BLOCK_BYTES // strategy.block_rows}, 1) AS load",
        f"explode(sequence(0, {strategy.tables - 1})) AS table",
    ).selectExpr(
        "id",
        "load",
        "table",
        f"xxhash64({comma_separated([*strategy.within, 'table', code_expr])}) AS bucket",
    )
    bucket_stats = aggregate_by(
        members,
        ["bucket"],
        "count(1) AS size",
        "sum(load) AS total_load",
        "min(id) AS first_id",
    )
    # Spark's skew join optimization applies only if neither side comes directly from an aggregate.
    return members.join(materialize(bucket_stats.filter("size > 1")), "bucket")


def _find_hot_bucket_items(
    members: DataFrame, unique_items: DataFrame, strategy: SearchStrategy
) -> DataFrame:
    """Return the items in hot buckets. `crowd` is the smallest id across an item's hot buckets."""
    hot_members = members.filter(f"total_load > {strategy.block_rows}")
    hot_items = aggregate_by(hot_members, ["id"], "min(first_id) AS crowd")
    return hot_items.join(
        unique_items.select("id", "version", "copies", "n_bytes"), "id"
    )


def _assign_blocks(
    members: DataFrame, cliques: DataFrame, strategy: SearchStrategy
) -> DataFrame:
    """Assign each member a `clique` and a `block`, paired with the bucket's first `faces` blocks.

    The bucket's largest clique fills the last blocks, which pair only with blocks of other items.
    """

    def block_count_expr(size_expr: str, load_expr: str) -> str:
        return f"int(least({size_expr}, ceil(({load_expr}) / {strategy.block_rows})))"

    anchors = cliques.select("id", "anchor")
    clique_stats = aggregate_by(
        members.join(anchors, "id"),
        ["bucket", "anchor"],
        "sum(load) AS load",
        "count(1) AS size",
    )
    largest_cliques = aggregate_by(
        clique_stats, ["bucket"], "max(struct(load, size, anchor)) AS largest"
    )
    clique_size = "coalesce(largest.size, 0)"
    clique_load = "coalesce(largest.load, 0)"
    return (
        members.join(materialize(largest_cliques), "bucket", "left")
        .selectExpr(
            "*",
            f"{block_count_expr(clique_size, clique_load)} AS tight",
            f"{block_count_expr(f'size - {clique_size}', f'total_load - {clique_load}')} AS loose",
        )
        .filter("loose > 0")
        .join(anchors, "id", "left")
        .selectExpr("*", "anchor = largest.anchor AS is_tight", "xxhash64(id) AS lot")
        .selectExpr(
            "id",
            "table",
            "bucket",
            "coalesce(anchor, id) AS clique",
            "int(IF(is_tight, loose + pmod(lot, tight), pmod(lot, loose))) AS block",
            "IF(is_tight, loose, loose + tight) AS faces",
        )
    )


def _generate_candidates(
    blocks: DataFrame, unique_items: DataFrame, strategy: SearchStrategy
) -> DataFrame:
    tiles = (
        blocks.join(unique_items.drop("fingerprint"), "id")
        .withColumn("other", F.expr("explode(sequence(0, faces - 1))"))
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
        .drop("faces", "other")
    )
    return _by_tile(tiles).mapInArrow(
        partial(_pick_candidates, strategy),
        "bucket long, low_block int, high_block int, block int, id long, version long, "
        "copies long, n_bytes long, partners array<int>",
    )


def _find_verified_links(
    candidates: DataFrame, contents: DataFrame, strategy: SearchStrategy
) -> DataFrame:
    candidate_keys = broadcast_if_small(
        candidates.select("id", "version").distinct(), candidates.count()
    )
    candidate_contents = contents.join(
        candidate_keys, ["id", "version"], "left_semi"
    ).dropDuplicates(["id"])
    return _by_tile(
        candidates.join(candidate_contents.drop("version"), "id", "left")
    ).mapInArrow(
        partial(_verify_candidates, strategy.verify), "id long, anchor long, links long"
    )


def _by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "block", "id"
    )


def _tile_sizes(batch: pa.RecordBatch) -> np.ndarray:
    starts = np.flatnonzero(run_starts(*(to_numpy(batch[name]) for name in _TILE_KEYS)))
    return np.diff(starts, append=len(batch))


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches of whole tiles, each with about one block of content."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        sizes = _tile_sizes(rows)
        offsets = lengths_to_offsets(sizes)
        tile_slices = slice_by_cost(
            row_sums(to_numpy(rows["n_bytes"]), sizes), _BLOCK_BYTES
        )
        chunks = [
            rows[offsets[tile_slice.start] : offsets[tile_slice.stop]]
            for tile_slice in tile_slices
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def _tile_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs to compare in each tile, in order and in bounded chunks."""
    sizes = _tile_sizes(batch)
    ends = np.repeat(np.cumsum(sizes), sizes)
    block, low, high = (
        to_numpy(batch[name]) for name in ("block", "low_block", "high_block")
    )
    row_indices = np.arange(len(batch))
    cross_block_counts = np.repeat(row_sums(block == high, sizes), sizes) * (
        block == low
    )
    counts = np.where(low == high, ends - row_indices - 1, cross_block_counts)
    for chunk in slice_by_cost(counts, _PAIRS_PER_BATCH):
        yield np.repeat(row_indices[chunk], counts[chunk]), concat_ranges(
            ends[chunk] - counts[chunk], counts[chunk]
        )


def _pick_candidates(strategy: SearchStrategy, batches: Batches) -> Batches:
    """Keep rows in a candidate pair. `partners` holds forward offsets to the paired output rows."""
    for batch in _rebatch_by_tile(batches):
        codes = np.zeros((len(batch), strategy.tables, 8), np.uint8)
        codes[..., : strategy.code_bytes] = get_value_bytes(batch["signature"]).reshape(
            *codes.shape[:2], -1
        )
        codes = codes.view(np.uint64)[..., 0]
        table = to_numpy(batch["table"])
        candidate_pairs = []
        clique = to_numpy(batch["clique"])
        for left, right in _tile_pairs(batch):
            pairs = np.stack([left, right])[:, clique[left] != clique[right]]
            first_collision = (codes[pairs[0]] == codes[pairs[1]]).argmax(axis=1)
            pairs = pairs[:, (table[pairs] == first_collision).all(axis=0)]
            candidate_pairs.append(
                pairs[:, strategy.prune(batch, *pairs)] if strategy.prune else pairs
            )
        left, right = np.concatenate(candidate_pairs, axis=1)
        is_candidate = np.zeros(len(batch), bool)
        is_candidate[left] = is_candidate[right] = True
        positions = np.cumsum(is_candidate, dtype=np.int32)
        partners = to_list_array(
            positions[right] - positions[left], np.bincount(left, minlength=len(batch))
        )
        output = batch.select(
            [*_TILE_KEYS, "block", "id", "version", "copies", "n_bytes"]
        )
        yield output.append_column("partners", partners).filter(is_candidate)


def _verify_candidates(verify: PairPredicate, batches: Batches) -> Batches:
    for batch in _rebatch_by_tile(batches):
        left = lengths_to_row_indices(get_lengths(batch["partners"]))
        right = left + to_numpy(batch["partners"].flatten())
        is_similar = verify(batch, left, right)
        left, right = left[is_similar], right[is_similar]

        ids = to_numpy(batch["id"])
        copies = to_numpy(batch["copies"])
        link_counts = np.zeros(len(batch), np.int64)
        anchors = np.arange(len(batch))
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_sets(anchors, left, right)
        yield pa.record_batch(
            {"id": ids, "anchor": ids[anchors], "links": link_counts}
        ).filter(link_counts > 0)
