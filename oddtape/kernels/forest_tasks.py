"""Isolation forest sampling, training and scoring on a single Arrow table or batch.

A *pool* holds a uniform sample of one group's training rows, for the batch of trees that starts at
`first_tree`. It also has the columns `lot` (a random sort key), `training_rows` (the row count of
the whole group) and `forest_seed`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, floor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from oddtape.kernels.trees import (
    LEAF,
    Forest,
    draw_sample_indices,
    build_trees,
    draw_split_randoms,
    training_scores,
)

# Maximum number of four-byte lookup grid entries across all forests in one task.
_GRID_BUDGET = 32_000_000

# Tie-breaker for rows with the same random sort key.
_TIEBREAK_ORDER = [("ticker", "ascending"), ("date", "ascending")]


@dataclass(frozen=True)
class PoolTask:
    """Samples, trains on or scores a pool. All three methods use the same random draws."""

    keys: Sequence[str]
    features: Sequence[str]
    trees: int
    trees_per_task: int
    sample_size: int

    def samples(self, pool: pa.Table) -> pa.Table:
        """Return each pool row once for every `tree` that samples it."""
        pool, samples, _ = self._deal(pool)
        tree_ids = pool["first_tree"][0].as_py() + np.arange(
            len(samples), dtype=np.int32
        )
        return pool.take(samples.ravel()).append_column(
            "tree", [tree_ids.repeat(samples.shape[1])]
        )

    def nodes(self, pool: pa.Table) -> pa.Table:
        """Build the pool's trees and return one row per node, with the group keys."""
        pool, samples, split_randoms = self._deal(pool)
        nodes = build_trees(self._points(pool), samples, split_randoms)
        nodes["tree"] += pool["first_tree"][0].as_py()
        is_leaf = nodes["feature"] == LEAF
        first_row = np.zeros(len(is_leaf), dtype=int)
        return pa.table(
            {
                **{key: pool[key].take(first_row) for key in self.keys},
                **{
                    name: nodes[name].astype(np.int32)
                    for name in ("tree", "node", "depth")
                },
                "row_count": nodes["row_count"],
                "feature": pa.array(self.features).take(
                    pa.array(nodes["feature"], mask=is_leaf)
                ),
                "threshold": pa.array(nodes["threshold"], mask=is_leaf),
            }
        )

    def own_scores(self, group: pa.Table, percentile: float) -> pa.Table:
        """Train on a whole group; append its size, each row's `raw_score` and the score percentile.

        The group is the pool for every batch, so its `lots` array has one sort key per batch.
        """
        group_size = np.full(len(group), len(group))
        group = group.sort_by(_TIEBREAK_ORDER).append_column(
            "training_rows", [group_size]
        )
        sort_keys = pc.list_flatten(group["lots"]).to_numpy().reshape(len(group), -1).T
        first_trees = range(0, self.trees, self.trees_per_task)
        batches = [
            self._deal_batch(group, *batch) for batch in zip(first_trees, sort_keys)
        ]
        scores = training_scores(
            self._points(group), *map(np.concatenate, zip(*batches))
        )
        rank = (len(scores) - 1) * Fraction(str(percentile)) / 100
        lower, upper = np.sort(scores)[[floor(rank), ceil(rank)]]
        offsets = np.full(
            len(scores), lower + (upper - lower) * float(rank - floor(rank))
        )
        rows = group.drop_columns(["forest_seed", "lots"])
        return rows.append_column("raw_score", [scores]).append_column(
            "score_offset", [offsets]
        )

    def _deal(self, pool: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        pool = pool.sort_by(_TIEBREAK_ORDER)
        return pool, *self._deal_batch(
            pool, pool["first_tree"][0].as_py(), pool["lot"].to_numpy()
        )

    def _deal_batch(
        self, pool: pa.Table, first_tree: int, sort_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Draw all random inputs for a batch of trees: sample indices and random split values."""
        rng = np.random.default_rng(
            [first_tree, pool["forest_seed"][0].as_py() % 2**64]
        )
        n_trees = min(self.trees_per_task, self.trees - first_tree)
        indices = draw_sample_indices(
            pool["training_rows"][0].as_py(), n_trees, self.sample_size, rng
        )
        return np.argsort(sort_keys, kind="stable")[indices], draw_split_randoms(
            indices, len(self.features), rng
        )

    def _points(self, pool: pa.Table) -> np.ndarray:
        return np.column_stack([pool[name].to_numpy() for name in self.features])


def load_forests(nodes: pa.Table, features: Sequence[str]) -> dict[int, Forest]:
    """Load a node table into `Forest` objects for scoring, keyed by `forest_id`."""
    nodes = nodes.sort_by(
        [(name, "ascending") for name in ("forest_id", "depth", "tree", "node")]
    )
    columns = {
        name: nodes[name].to_numpy()
        for name in ("tree", "depth", "row_count", "threshold")
    }
    feature_indices = pc.index_in(nodes["feature"], pa.array(features)).fill_null(LEAF)
    columns["feature"] = feature_indices.to_numpy().astype(int)
    indices_by_forest = _group_indices_by_id(nodes["forest_id"].to_numpy())
    return {
        forest_id: Forest(
            {name: column[indices] for name, column in columns.items()},
            _GRID_BUDGET // len(indices_by_forest),
        )
        for forest_id, indices in indices_by_forest.items()
    }


def score_batch(
    forests: Mapping[int, Forest], forest_ids: pa.Array, features: Sequence[pa.Array]
) -> pa.StructArray:
    """Return each row's `mean_path_length` and `raw_score`, or nulls if its forest is missing."""
    points = np.column_stack([np.asarray(column) for column in features])
    lengths, scores = np.full((2, len(points)), np.nan)
    for forest_id, indices in _group_indices_by_id(np.asarray(forest_ids)).items():
        if forest_id in forests:
            lengths[indices] = forests[forest_id].path_lengths(points[indices])
            scores[indices] = forests[forest_id].raw_scores(lengths[indices])
    return pa.StructArray.from_arrays(
        [pa.array(column, mask=np.isnan(column)) for column in (lengths, scores)],
        ["mean_path_length", "raw_score"],
    )


def _group_indices_by_id(ids: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(ids, kind="stable")
    unique_ids, starts = np.unique(ids[order], return_index=True)
    return dict(zip(unique_ids.tolist(), np.split(order, starts[1:])))
