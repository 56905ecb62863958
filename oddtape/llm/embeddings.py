"""Find near-duplicate vectors with random-hyperplane LSH (Charikar, 2002) and exact cosines."""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddtape.llm.batches import (
    Batches,
    to_binary_array,
    get_value_bytes,
    get_lengths,
    rebatch_by_size,
    slice_by_cost,
    to_numpy,
)
from oddtape.llm.cliques import ROUNDING_MARGIN, Ball
from oddtape.llm.similarity import (
    SearchStrategy,
    binomial_pmf,
    find_similarity_components,
)

_BATCH_VALUES = 1 << 18
_PLANE_DIMENSIONS_PER_CHUNK = 1024
_POPCOUNT_TABLE = np.array([byte.bit_count() for byte in range(256)], np.uint8)


@dataclass(frozen=True)
class CosineSettings:
    """`tolerance` bounds two false-negative rates for a pair exactly at the threshold: colliding in
    no LSH table, and being pruned by Hamming distance. Both are far lower for more similar pairs.
    """

    threshold: float = 0.98
    tolerance: float = 1e-6
    block_rows: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1):
            raise ValueError(f"settings out of range: {self}")

    @property
    def separation(self) -> float:
        """The probability that a random hyperplane separates a pair exactly at the threshold."""
        return math.acos(self.threshold) / math.pi

    def tables_and_bits(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of LSH tables and the number of hash bits per table.

        Bits grow with `n_vectors` to keep random collisions rare; more tables restore the recall.
        """
        bits = min(max(n_vectors.bit_length() + 2, 8), 64)
        collision_prob = (1 - self.separation) ** bits
        return (
            math.ceil(
                math.log(self.tolerance, max(1 - collision_prob, self.tolerance))
            ),
            bits,
        )

    def most_differing_signs(self, n_planes: int) -> int:
        """Return the Hamming distance above which a pair is treated as a random collision."""
        tail_probs = np.cumsum(binomial_pmf(n_planes, self.separation)[::-1])
        return int(np.count_nonzero(tail_probs > self.tolerance)) - 1


def near_duplicate_vectors(
    vectors: DataFrame,
    within: str | None = None,
    settings: CosineSettings = CosineSettings(),
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`) whose float64 cosine similarity reaches the threshold.

    Returns `vec_id`, `n_links` (the number of directly linked vectors), `component_id` (the
    smallest id in the connected component) and `kept` (`vec_id` = `component_id`). If `within`
    names a column, only rows with the same non-null value in it are compared.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never
    linked, nor are two vectors of different lengths. Otherwise, equal vectors always link. Rows
    that share an id are deduplicated to the one with the smallest hash. Rows with a null id are
    dropped, other columns are ignored, and empty input gives an empty result.
    """
    contents = (
        vectors.select(
            F.col("vec_id").cast("long").alias("id"),
            (F.col(within).cast("string") if within else F.lit("")).alias("scope"),
            "embedding",
        )
        .filter("id IS NOT NULL")
        .withColumn("space", F.expr("xxhash64(scope, array_size(embedding))"))
        .withColumn(
            "version", F.expr("xxhash64(scope, array_size(embedding), embedding)")
        )
    )
    tables, bits = settings.tables_and_bits(vectors.count())
    sketches = contents.mapInArrow(
        partial(_compute_sketches, tables, bits, settings.seed),
        "id long, version long, space long, n_bytes long, fingerprint binary, signature binary",
    )
    strategy = SearchStrategy(
        tables=tables,
        code_bytes=math.ceil(bits / 8),
        block_rows=settings.block_rows,
        within=("space",),
        prune=partial(
            _is_within_hamming_distance, settings.most_differing_signs(tables * bits)
        ),
        verify=partial(_reaches_threshold, settings.threshold),
        ball=Ball(_compute_unit_centroid, partial(_is_near_centre, settings.threshold)),
    )
    return find_similarity_components(
        sketches, contents.drop("space"), strategy
    ).selectExpr("id AS vec_id", "n_links", "component_id", "id = component_id AS kept")


def _group_vectors_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of valid vectors for each embedding dimension.

    Each vector is scaled by a power of two, which preserves cosines and prevents overflow.
    """
    non_null = to_numpy(batch["embedding"].is_valid()) & to_numpy(
        batch["scope"].is_valid()
    )
    lengths = get_lengths(batch["embedding"]) * non_null
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        values = batch["embedding"].take(rows).flatten().cast(pa.float64())
        matrix = to_numpy(values).reshape(-1, length)
        max_abs = np.abs(matrix).max(axis=1)
        valid = np.isfinite(max_abs) & (max_abs > 0)
        if valid.any():
            yield rows[valid], np.ldexp(
                matrix[valid], -np.frexp(max_abs[valid])[1][:, None]
            )


def _compute_hyperplane_signs(
    matrix: np.ndarray, n_planes: int, seed: int
) -> np.ndarray:
    """Return whether each vector lies on the positive side of each random hyperplane."""
    rng = np.random.default_rng(seed)
    projections = np.zeros((len(matrix), n_planes))
    for start in range(0, matrix.shape[1], _PLANE_DIMENSIONS_PER_CHUNK):
        chunk = matrix[:, start : start + _PLANE_DIMENSIONS_PER_CHUNK]
        projections += chunk @ rng.standard_normal((chunk.shape[1], n_planes))
    return projections > 0


def _compute_sketches(tables: int, bits: int, seed: int, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "embedding", _BATCH_VALUES):
        scopes = batch["scope"].to_pylist()
        signatures = np.zeros((len(batch), tables, math.ceil(bits / 8)), np.uint8)
        fingerprints = [None] * len(batch)
        for rows, matrix in _group_vectors_by_dimension(batch):
            signs = _compute_hyperplane_signs(matrix, tables * bits, seed)
            signatures[rows] = np.packbits(signs.reshape(-1, tables, bits), axis=2)
            for row, vector in zip(rows, matrix):
                content = f"{len(vector)} {scopes[row]}".encode() + vector.tobytes()
                fingerprints[row] = hashlib.blake2b(content, digest_size=16).digest()
        yield pa.record_batch(
            {
                "id": batch["id"],
                "version": batch["version"],
                "space": batch["space"],
                "n_bytes": 8 * get_lengths(batch["embedding"]),
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "signature": to_binary_array(
                    signatures, np.full(len(batch), signatures[0].size)
                ),
            }
        )


def _is_within_hamming_distance(
    limit: int, batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    signatures = get_value_bytes(batch["signature"]).reshape(len(batch), -1)
    return _POPCOUNT_TABLE[signatures[left] ^ signatures[right]].sum(axis=1) <= limit


def _reaches_threshold(
    threshold: float, batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    scopes = to_numpy(batch["scope"].dictionary_encode().indices)
    is_similar = np.zeros(len(left), bool)
    for rows, matrix in _group_vectors_by_dimension(batch):
        norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
        matrix_idx = np.full(len(batch), -1)
        matrix_idx[rows] = np.arange(len(rows))
        pairs = np.flatnonzero((matrix_idx[left] >= 0) & (matrix_idx[right] >= 0))
        for chunk in slice_by_cost(np.full(len(pairs), matrix.shape[1]), _BATCH_VALUES):
            left_idx = matrix_idx[left[pairs[chunk]]]
            right_idx = matrix_idx[right[pairs[chunk]]]
            products = np.einsum("ij,ij->i", matrix[left_idx], matrix[right_idx])
            is_similar[pairs[chunk]] = (
                products / (norms[left_idx] * norms[right_idx]) >= threshold
            )
    return is_similar & (scopes[left] == scopes[right])


def _normalize_vectors(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_unit_centroid(batch: pa.RecordBatch) -> bytes:
    """Return the normalized centroid of one group's unit vectors, or zeros if they cancel out."""
    _, matrix = next(_group_vectors_by_dimension(batch))
    vector_sum = _normalize_vectors(matrix).sum(axis=0)
    norm = np.linalg.norm(vector_sum)
    return (
        vector_sum / norm if norm > ROUNDING_MARGIN else np.zeros_like(vector_sum)
    ).tobytes()


def _is_near_centre(
    threshold: float, centre: bytes, batch: pa.RecordBatch
) -> np.ndarray:
    centroid = np.frombuffer(centre)
    is_near = np.zeros(len(batch), bool)
    min_cosine = math.cos(math.acos(threshold) / 2) + ROUNDING_MARGIN
    for rows, matrix in _group_vectors_by_dimension(batch):
        if matrix.shape[1] == len(centroid):
            is_near[rows] = _normalize_vectors(matrix) @ centroid >= min_cosine
    return is_near
