"""Train and score Isolation Forests for groups of any size, one forest per group.

Each tree trains on only a few hundred rows, so a batch of trees needs a fixed-size sample pool
regardless of group size. Spark counts each group, samples each batch's pool with a separate hash,
and trains the batches in parallel. Scoring broadcasts the forests, if they fit, to avoid a shuffle.
All randomness derives from the seed and the row keys, so results are independent of row order,
partitioning and task retries.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from math import sqrt

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddtape.execution.sizing import (
    prepare_lookup_table,
    can_broadcast,
    checkpoint_with_metrics,
)
from oddtape.functions.expressions import comma_separated, aggregate_by
from oddtape.kernels.forest_tasks import PoolTask, load_forests, score_batch
from oddtape.settings import DEFAULT_FOREST_SETTINGS, FEATURES, ForestSettings
from oddtape.tables import TICKER_DAY_KEY

_NODE_SCHEMA = (
    "tree int, node int, depth int, row_count bigint, feature string, threshold double"
)
_SCORE_TYPE = "struct<mean_path_length: double, raw_score: double>"

_TREES_PER_TASK = 10
_TASKS_PER_CORE = 4

_ROW_SEED = f"xxhash64(forest_seed, {comma_separated(TICKER_DAY_KEY)}) AS row_seed"

# Target rows per scoring shard when the forests are too large to broadcast.
_ROWS_PER_SHARD = 200_000


class Forests:
    """Fitted forests, stored as a table with the group's `keys` and one row per tree node."""

    def __init__(self, nodes: DataFrame, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        self._nodes = checkpoint_with_metrics(nodes)
        self._forest_id = f"xxhash64({comma_separated(keys)})"

    @property
    def nodes(self) -> DataFrame:
        return self._nodes.rows

    def score(self, df: DataFrame) -> DataFrame:
        """Add `mean_path_length` and `raw_score`, which are null for a group without a forest."""
        use_broadcast = can_broadcast(df.sparkSession, self._nodes.count)
        scored_df = (
            self._score_in_place(df) if use_broadcast else self._score_shuffled(df)
        )
        return scored_df.selectExpr(
            *df.columns, "score.mean_path_length", "score.raw_score"
        )

    @cached_property
    def _broadcast(self) -> Broadcast:
        nodes = self.nodes.selectExpr("*", f"{self._forest_id} AS forest_id").drop(
            *self.keys
        )
        return nodes.sparkSession.sparkContext.broadcast(nodes.toArrow())

    def _score_in_place(self, df: DataFrame) -> DataFrame:
        broadcast_nodes = self._broadcast

        @F.arrow_udf(_SCORE_TYPE)
        def score_batches(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            forests = load_forests(broadcast_nodes.value, FEATURES)
            for forest_ids, *features in batches:
                yield score_batch(forests, forest_ids, features)

        # Marked nondeterministic only to stop Spark copying the UDF into filters and join conditions.
        score_udf = score_batches.asNondeterministic()
        return df.withColumn("score", score_udf(F.expr(self._forest_id), *FEATURES))

    def _score_shuffled(self, df: DataFrame) -> DataFrame:
        """Score each group in shards of bounded size, replicating its forest to every shard."""

        def score_shard(shard: pa.Table, nodes: pa.Table) -> pa.Table:
            features = [shard[name] for name in FEATURES]
            scores = score_batch(
                load_forests(nodes, FEATURES), shard["forest_id"], features
            )
            return shard.append_column("score", scores)

        forest_id_expr = f"{self._forest_id} AS forest_id"
        df = df.selectExpr("*", forest_id_expr)
        shard_counts = prepare_lookup_table(
            aggregate_by(
                df, ["forest_id"], f"ceil(count(1) / {_ROWS_PER_SHARD}) AS shards"
            )
        )
        sharded_df = df.join(shard_counts, "forest_id").selectExpr(
            *df.columns,
            f"pmod(xxhash64({comma_separated(df.columns)}), shards) AS shard",
        )
        replicated_nodes = (
            self.nodes.selectExpr("*", forest_id_expr)
            .join(shard_counts, "forest_id")
            .selectExpr("*", "explode(sequence(0L, shards - 1)) AS shard")
        )
        return (
            sharded_df.groupBy("forest_id", "shard")
            .cogroup(replicated_nodes.groupBy("forest_id", "shard"))
            .applyInArrow(
                score_shard, f"{_schema_ddl(sharded_df)}, score {_SCORE_TYPE}"
            )
        )


def fit(
    df: DataFrame,
    keys: Sequence[str],
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> Forests:
    """Train a forest on each group's `FEATURES`. `df` is scanned twice, so materialize it first.

    Ticker and date must be unique within a group. A key named `seed` overrides `settings.seed`.
    """
    task = _make_pool_task(keys, settings)
    pools = _build_sample_pools(df, keys, settings)
    schema = f"{_schema_ddl(pools.select(*keys))}, {_NODE_SCHEMA}"
    nodes = pools.groupBy(*keys, "first_tree").applyInArrow(
        lambda pool: task.nodes(pool), schema
    )
    return Forests(nodes, keys)


def sample_training_rows(
    df: DataFrame,
    keys: Sequence[str],
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Return the rows that `fit` samples to train each `tree`."""
    task = _make_pool_task(keys, settings)
    pools = _build_sample_pools(df, keys, settings)
    return (
        pools.groupBy(*keys, "first_tree")
        .applyInArrow(
            lambda pool: task.samples(pool), f"{_schema_ddl(pools)}, tree int"
        )
        .selectExpr(*dict.fromkeys([*keys, "tree", *TICKER_DAY_KEY, *FEATURES]))
    )


def score_within_tickers(
    df: DataFrame, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> DataFrame:
    """Add `training_rows`, `raw_score` and `score_offset` using one forest per ticker.

    A ticker has at most one row per date, so a single task trains, applies and discards its forest.
    The scores match `fit(df, ["ticker"]).score(df)`.
    """
    task = _make_pool_task(["ticker"], settings)
    batch_starts = range(0, settings.trees, _TREES_PER_TASK)
    sampling_keys_expr = (
        f"array({comma_separated(map(_sampling_key_expr, batch_starts))}) AS lots"
    )
    partitioned_df = (
        df.repartition(_num_forest_partitions(df.sparkSession), "ticker")
        .sortWithinPartitions("ticker")
        .selectExpr("*", _forest_seed_expr(["ticker"], settings))
        .selectExpr("*", _ROW_SEED)
        .selectExpr("* EXCEPT (row_seed)", sampling_keys_expr)
    )
    contamination_pct = settings.contamination_pct
    schema = f"{_schema_ddl(df)}, training_rows bigint, raw_score double, score_offset double"
    return partitioned_df.groupBy("ticker").applyInArrow(
        lambda group: task.own_scores(group, contamination_pct), schema
    )


def _num_forest_partitions(spark: SparkSession) -> int:
    """Return an explicit partition count, so AQE does not coalesce small but CPU-heavy partitions."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )


def _build_sample_pools(
    df: DataFrame, keys: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Keep the rows with the lowest sampling keys per group and tree batch, oversampling slightly."""
    min_pool_size = _TREES_PER_TASK * settings.sample_size
    # A margin of twelve standard deviations keeps the chance of an undersized pool below 1e-30.
    target_pool_size = min_pool_size + 12 * sqrt(min_pool_size) + 100
    group_stats = aggregate_by(df, keys, "count(1) AS training_rows").selectExpr(
        "*",
        _forest_seed_expr(keys, settings),
        f"({target_pool_size}D / training_rows - 0.5D) * pow(2, 64) AS highest_lot",
    )
    return (
        df.selectExpr(*dict.fromkeys([*keys, *TICKER_DAY_KEY, *FEATURES]))
        .join(prepare_lookup_table(group_stats), list(keys))
        .selectExpr("*", _ROW_SEED)
        .selectExpr("*", f"explode({_tree_batch_starts_expr(settings)}) AS first_tree")
        .selectExpr("*", f"{_sampling_key_expr('first_tree')} AS lot")
        .filter("lot <= highest_lot")
        .drop("row_seed", "highest_lot")
    )


def _sampling_key_expr(first_tree: int | str) -> str:
    """Return SQL for a row's sampling key (`lot`): a uniform 64-bit hash, independent per batch."""
    return f"xxhash64(row_seed, {first_tree})"


def _forest_seed_expr(keys: Sequence[str], settings: ForestSettings) -> str:
    seed = "seed" if "seed" in keys else settings.seed
    group_keys = [key for key in keys if key != "seed"]
    return (
        f"xxhash64({comma_separated([f'bigint({seed})', *group_keys])}) AS forest_seed"
    )


def _tree_batch_starts_expr(settings: ForestSettings) -> str:
    return f"sequence(0, {settings.trees - 1:d}, {_TREES_PER_TASK})"


def _make_pool_task(keys: Sequence[str], settings: ForestSettings) -> PoolTask:
    return PoolTask(
        list(keys), FEATURES, settings.trees, _TREES_PER_TASK, settings.sample_size
    )


def _schema_ddl(df: DataFrame) -> str:
    return comma_separated(f"{name} {dtype}" for name, dtype in df.dtypes)
