"""Find cliques (sets of pairwise linked items) in linear time.

Jaccard and angular distances satisfy the triangle inequality, so two items within half the distance
threshold of the same centre are linked and need no pairwise comparison. Any centre gives a correct
result; one in the middle of a cluster of near-duplicates covers most of that cluster.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oddtape.execution.scratch import materialize
from oddtape.execution.sizing import (
    broadcast_if_small,
    prepare_lookup_table,
    checkpoint_with_metrics,
)
from oddtape.functions.expressions import aggregate_by
from oddtape.llm.batches import Batches, slice_by_cost, to_numpy
from oddtape.operators.ordering import top_n_per_key

# Shrink each ball by this margin so that rounding errors cannot link a pair below the threshold.
ROUNDING_MARGIN = 1e-9

_ITEM_KEYS = ["id", "version"]
_ITEMS_PER_CENTRE = 15
_BATCH_BYTES = 1 << 20
# The broadcast limit is a row count that assumes rows of about this size.
_ROW_BYTES = 32


@dataclass(frozen=True)
class Ball:
    """A metric ball. `centre` computes the centre of a sample of items, and `contains` tests which
    items lie within half the distance threshold of a centre.
    """

    centre: Callable[[pa.RecordBatch], bytes]
    contains: Callable[[bytes, pa.RecordBatch], np.ndarray]


def find_cliques(clusters: DataFrame, contents: DataFrame, ball: Ball) -> DataFrame:
    """Return `id`, `anchor` and `links` for the items that lie within their cluster's ball.

    `clusters` has one row per item: `id`, `version`, `copies`, `n_bytes` and `crowd` (the cluster
    id). `anchor` is the clique's smallest id, and `links` counts the copies of its other items.
    """
    checkpoint = checkpoint_with_metrics(clusters)
    if not checkpoint.count:
        return checkpoint.rows.selectExpr(
            "id", "id AS anchor", "copies AS links"
        ).limit(0)
    members = materialize(
        contents.join(checkpoint.as_join_side(), _ITEM_KEYS)
        .join(_compute_centres(checkpoint.rows, contents, ball), "crowd")
        .mapInArrow(
            partial(_filter_within_ball, ball), "id long, crowd long, copies long"
        )
        .distinct()
    )
    cliques = aggregate_by(
        members, ["crowd"], "min(id) AS anchor", "sum(copies) AS total"
    )
    return members.join(prepare_lookup_table(cliques), "crowd").selectExpr(
        "id", "anchor", "total - copies AS links"
    )


def _compute_centres(clusters: DataFrame, contents: DataFrame, ball: Ball) -> DataFrame:
    """Compute each cluster's `centre` from a sample, broadcasting the result if it is small."""

    def compute_centre(group: pa.Table) -> pa.Table:
        centre = ball.centre(pa.concat_batches(group.sort_by("id").to_batches()))
        return pa.table({"crowd": group["crowd"][:1], "centre": [centre]})

    sample = top_n_per_key(clusters, ["crowd"], "xxhash64(id), id", _ITEMS_PER_CENTRE)
    sample_contents = contents.join(
        prepare_lookup_table(sample.select(*_ITEM_KEYS, "crowd")), _ITEM_KEYS
    ).dropDuplicates(["id"])
    centres = checkpoint_with_metrics(
        sample_contents.groupBy("crowd").applyInArrow(
            compute_centre, "crowd long, centre binary"
        ),
        f"sum(1 + length(centre) DIV {_ROW_BYTES}) AS size",
    )
    return broadcast_if_small(centres.rows, centres.metrics["size"])


def _filter_within_ball(ball: Ball, batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in slice_by_cost(to_numpy(batch["n_bytes"]), _BATCH_BYTES):
            cluster_ids = to_numpy(batch[row_slice]["crowd"])
            for cluster_id in np.unique(cluster_ids):
                rows = batch[row_slice].filter(cluster_ids == cluster_id)
                in_ball = ball.contains(rows["centre"][0].as_py(), rows)
                yield rows.select(["id", "crowd", "copies"]).filter(in_ball)
