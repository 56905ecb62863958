"""Build isolation trees on a bounded pool of rows, and score batches of rows with them.

Implements Liu, Ting and Zhou, "Isolation Forest", ICDM 2008. All trees in a forest are processed
together, one level at a time, so every step is vectorized.
"""

import numpy as np

EULER_GAMMA = 0.5772156649
LEAF = -1

# Path lengths are integer multiples of this, so their sum is exact and independent of batching.
_LENGTH_UNIT = 2.0**-26

# Rows scored per chunk; small enough for the working set to fit in the CPU cache.
_CHUNK_ROWS = 320

# Traversing the trees for this many rows takes about as long as building the lookup grids.
_MIN_ROWS_FOR_GRIDS = 2_000

Nodes = dict[str, np.ndarray]


def expected_depth(sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of further splits needed to isolate one of `sizes` rows."""
    clamped = np.maximum(sizes, 3)
    estimate = 2 * (np.log(clamped - 1) + EULER_GAMMA) - 2 * (clamped - 1) / clamped
    return np.where(sizes > 2, estimate, sizes - 1)


def draw_sample_indices(
    row_count: int, n_trees: int, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw each tree's training rows as indices into a shuffled pool.

    Every tree samples from all `row_count` rows. Only the overlap between draws matters, not the
    row identities, so the distinct draws are renumbered from 0. The pool then needs at most
    `n_trees * sample_size` rows, and the samples are still exactly uniform and independent.
    """
    if row_count <= 4 * sample_size:
        return rng.permuted(np.tile(np.arange(row_count), (n_trees, 1)), axis=1)[
            :, :sample_size
        ]
    draws = np.array(
        [rng.choice(row_count, sample_size, replace=False) for _ in range(n_trees)]
    )
    return np.unique(draws, return_inverse=True)[1].reshape(draws.shape)


def draw_split_randoms(
    samples: np.ndarray, n_features: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw uniform values for every potential split: one per feature and one for the threshold."""
    n_trees, sample_size = samples.shape
    return rng.random((n_trees, 2 ** _max_depth(sample_size), n_features + 1))


def _max_depth(sample_size: int) -> int:
    return (max(sample_size, 2) - 1).bit_length()


def build_trees(
    points: np.ndarray, samples: np.ndarray, split_randoms: np.ndarray
) -> Nodes:
    """Build one tree per row of `samples` (indices into `points`) and `split_randoms`.

    Returns the nodes sorted by depth, tree and node. Node k has children 2k and 2k + 1.
    """
    return _build_trees_with_leaves(points, samples, samples.shape[1], split_randoms)[0]


def training_scores(
    points: np.ndarray, samples: np.ndarray, split_randoms: np.ndarray
) -> np.ndarray:
    """Return the raw scores of `points` under the forest that `build_trees` fits to them.

    Training already routes each sampled row to its leaf. If there are few out-of-bag rows, they
    are routed in the same pass, which avoids a second traversal.
    """
    n_trees, sample_size = samples.shape
    if len(points) > 4 * sample_size:
        forest = Forest(build_trees(points, samples, split_randoms))
        return forest.raw_scores(forest.path_lengths(points))
    row_indices = np.broadcast_to(np.arange(sample_size), samples.shape)
    if len(points) > sample_size:
        is_out_of_bag = np.ones((n_trees, len(points)), dtype=bool)
        np.put_along_axis(is_out_of_bag, samples, False, axis=1)
        row_indices = np.hstack(
            [samples, np.nonzero(is_out_of_bag)[1].reshape(n_trees, -1)]
        )
    nodes, leaves = _build_trees_with_leaves(
        points, row_indices, sample_size, split_randoms
    )
    forest = Forest(nodes)
    return forest.raw_scores(forest.lengths_at(row_indices.T.ravel(), leaves))


def _build_trees_with_leaves(
    points: np.ndarray,
    row_indices: np.ndarray,
    sample_size: int,
    split_randoms: np.ndarray,
) -> tuple[Nodes, np.ndarray]:
    """Build each tree on the first `sample_size` of its `row_indices`.

    Returns the nodes and the leaf index of each entry in the flattened `row_indices.T`.
    """
    n_trees = len(row_indices)
    max_depth = _max_depth(sample_size)
    n_sampled = n_trees * sample_size
    max_nodes = n_trees * (2 * sample_size - 1)
    values = points.astype(float).ravel()
    row_start = row_indices.T.ravel() * points.shape[1]
    # Nodes are indexed consecutively across levels. A leaf is its own left child and no value
    # exceeds its NaN threshold, so rows that reach a leaf stay there.
    feature = np.zeros(max_nodes, dtype=int)
    threshold = np.full(max_nodes, np.nan)
    left_child = np.arange(max_nodes)
    tree = np.arange(n_trees)
    node = np.ones(n_trees, dtype=int)
    row_node, level, levels = np.tile(tree, row_indices.shape[1]), slice(0, n_trees), []
    # Every level reuses these buffers. All indices are valid; "clip" only avoids a copy in `take`.
    scratch, (row_value, row_threshold) = np.empty_like(row_node), np.empty(
        (2, len(row_node))
    )
    for depth in range(max_depth + 1):
        row_count = np.bincount(row_node[:n_sampled])[level]
        levels.append((tree, node, np.full(len(node), depth), row_count))
        if depth == max_depth:
            break
        draws = split_randoms.reshape(-1, split_randoms.shape[2]).take(
            tree * split_randoms.shape[1] + node, axis=0
        )
        # Split on the non-constant feature with the highest draw. That is nearly always the highest
        # draw overall, so start by computing only that feature's range.
        feature[level] = np.argmax(1 + draws[:, :-1], axis=1)
        feature.take(row_node, out=scratch, mode="clip")
        values.take(np.add(scratch, row_start, out=scratch), out=row_value, mode="clip")
        low, high = (
            bound[level]
            for bound in _min_max_by_group(
                row_value[:n_sampled], row_node[:n_sampled], level.stop
            )
        )
        constant_nodes = np.flatnonzero(~(low < high) & (row_count > 1))
        if len(constant_nodes):
            is_constant = np.zeros(level.stop, dtype=bool)
            is_constant[level][constant_nodes] = True
            affected_rows = np.flatnonzero(is_constant.take(row_node))
            sampled_rows = affected_rows[affected_rows < n_sampled]
            group_ids = np.searchsorted(
                constant_nodes, row_node[sampled_rows] - level.start
            )
            (
                feature[level][constant_nodes],
                low[constant_nodes],
                high[constant_nodes],
            ) = _choose_split_features(
                points[row_start[sampled_rows] // points.shape[1]],
                group_ids,
                draws[constant_nodes, :-1],
            )
            row_value[affected_rows] = values[
                row_start[affected_rows] + feature[row_node[affected_rows]]
            ]
        splits = np.flatnonzero(low < high)
        if not len(splits):
            break
        low = low[splits]
        high = high[splits]
        fraction = draws[splits, -1]
        split_value = np.clip(
            low * (1 - fraction) + high * fraction, low, np.nextafter(high, low)
        )
        threshold[level][splits] = split_value
        left_child[level][splits] = level.stop + 2 * np.arange(len(splits))
        goes_right = row_value > threshold.take(
            row_node, out=row_threshold, mode="clip"
        )
        np.add(
            left_child.take(row_node, out=scratch, mode="clip"),
            goes_right,
            out=row_node,
        )
        tree = tree[splits].repeat(2)
        node = 2 * node[splits].repeat(2)
        node[1::2] += 1
        level = slice(level.stop, level.stop + len(node))
    nodes = dict(
        zip(("tree", "node", "depth", "row_count"), map(np.concatenate, zip(*levels)))
    )
    is_leaf = left_child[: level.stop] == np.arange(level.stop)
    nodes["feature"] = np.where(is_leaf, LEAF, feature[: level.stop])
    nodes["threshold"] = threshold[: level.stop]
    return nodes, row_node


def _min_max_by_group(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum value of each group."""
    low = np.full(n_groups, np.inf)
    high = np.full(n_groups, -np.inf)
    np.minimum.at(low, group_ids, values)
    np.maximum.at(high, group_ids, values)
    return low, high


def _choose_split_features(
    points: np.ndarray, group_ids: np.ndarray, draws: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a random feature for each node, non-constant where possible, and its range."""
    lows, highs = np.stack(
        [_min_max_by_group(column, group_ids, len(draws)) for column in points.T],
        axis=2,
    )
    chosen = np.arange(len(draws)), np.argmax((lows < highs) + draws, axis=1)
    return chosen[1], lows[chosen], highs[chosen]


class Forest:
    """An isolation forest prepared for scoring. `nodes` must be in `build_trees` order.

    Scoring starts with tree traversal. After enough rows it switches to lookup grids, which give
    the same path lengths several times faster, provided they need at most `grid_budget` entries.
    """

    def __init__(self, nodes: Nodes, grid_budget: int = 0) -> None:
        lengths = nodes["depth"] + expected_depth(nodes["row_count"])
        self._nodes = {
            **nodes,
            "length": np.rint(lengths / _LENGTH_UNIT).astype(np.uint32),
        }
        self._trees = np.count_nonzero(nodes["depth"] == 0)
        self._grid_budget = grid_budget
        self._grids: _LookupGrids | None = None
        self._rows_seen = 0

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return each row's mean path length across all trees."""
        self._rows_seen += len(points)
        if self._grid_budget and self._rows_seen >= _MIN_ROWS_FOR_GRIDS:
            shapes = _grid_shapes(self._nodes, self._trees, points.shape[1])
            if (
                shapes.prod(axis=1).sum() + shapes.sum() * self._trees
                <= self._grid_budget
            ):
                self._grids = _LookupGrids(self._nodes, shapes)
            self._grid_budget = 0
        get_leaf_lengths = self._walk if self._grids is None else self._grids.look_up
        chunks = np.array_split(points, len(points) // _CHUNK_ROWS + 1)
        totals = np.concatenate(
            [get_leaf_lengths(chunk).sum(axis=1, dtype=int) for chunk in chunks]
        )
        return totals / self._trees * _LENGTH_UNIT

    def lengths_at(self, row_indices: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return mean path lengths from (row index, leaf index) pairs, one per row and tree."""
        return (
            np.bincount(row_indices, self._nodes["length"].take(leaves))
            / self._trees
            * _LENGTH_UNIT
        )

    def raw_scores(self, path_lengths: np.ndarray) -> np.ndarray:
        """Return scores between -1 and 0, lower for shorter paths. A one-row forest gives -0.5."""
        expected_length = self._nodes["length"][0] * _LENGTH_UNIT
        if not expected_length:
            return np.full(len(path_lengths), -0.5)
        return -np.exp2(-path_lengths / expected_length)

    def _walk(self, points: np.ndarray) -> np.ndarray:
        feature = self._nodes["feature"]
        threshold = self._nodes["threshold"]
        is_split = feature != LEAF
        # A leaf is its own left child and no value exceeds its NaN threshold, so rows stay there.
        first_child = self._trees + 2 * (np.cumsum(is_split) - 1)
        left_child = np.where(is_split, first_child, np.arange(len(feature)))
        row_start = np.arange(len(points))[:, None] * points.shape[1]
        row_node = np.broadcast_to(np.arange(self._trees), (len(points), self._trees))
        for _ in range(self._nodes["depth"][-1]):
            row_node = left_child[row_node] + (
                points.ravel()[row_start + feature[row_node]] > threshold[row_node]
            )
        return self._nodes["length"][row_node]


def _grid_shapes(nodes: Nodes, n_trees: int, n_features: int) -> np.ndarray:
    """Return the number of intervals that the split thresholds define per tree and feature."""
    splits = (nodes["tree"] * n_features + nodes["feature"])[nodes["feature"] != LEAF]
    return (
        np.bincount(splits, minlength=n_trees * n_features).reshape(n_trees, n_features)
        + 1
    )


class _LookupGrids:
    """Per-tree grids of path lengths, with the split thresholds as cell boundaries.

    One binary search per feature, over the thresholds of all trees, finds a row's cell in each grid.
    """

    def __init__(self, nodes: Nodes, shapes: np.ndarray) -> None:
        sizes = shapes.prod(axis=1)
        self._cells = np.empty(sizes.sum(), np.uint32)
        self._starts = (np.cumsum(sizes) - sizes).astype(np.int32)
        self._axes = []
        edges = np.zeros_like(nodes["tree"])
        for feature in range(shapes.shape[1]):
            splits = np.flatnonzero(nodes["feature"] == feature)
            splits = splits[np.argsort(nodes["threshold"][splits])]
            bin_indices = np.zeros((len(splits) + 1, len(shapes)), np.int32)
            bin_indices[1:] = np.cumsum(
                nodes["tree"][splits, None] == np.arange(len(shapes)), axis=0
            )
            edges[splits] = bin_indices[
                np.arange(1, len(bin_indices)), nodes["tree"][splits]
            ]
            strides = shapes[:, feature + 1 :].prod(axis=1, dtype=np.int32)
            self._axes.append((nodes["threshold"][splits], bin_indices * strides))
        grids = list(map(np.reshape, np.split(self._cells, self._starts[1:]), shapes))
        # Children are stored in parent order, so each split appends its children's bounding boxes.
        boxes = [(slice(None),) * shapes.shape[1]] * len(shapes)
        columns = (nodes["tree"], nodes["feature"], nodes["length"], edges)
        for box, tree, feature, length, edge in zip(
            boxes, *(column.tolist() for column in columns)
        ):
            if feature == LEAF:
                grids[tree][box] = length
            else:
                halves = slice(box[feature].start, edge), slice(edge, box[feature].stop)
                boxes += [
                    (*box[:feature], half, *box[feature + 1 :]) for half in halves
                ]

    def look_up(self, points: np.ndarray) -> np.ndarray:
        cell_indices = self._starts
        for (thresholds, offsets), values in zip(self._axes, points.T):
            cell_indices = cell_indices + offsets[np.searchsorted(thresholds, values)]
        return self._cells[cell_indices]
