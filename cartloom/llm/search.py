"""Exact top-k inner product search over a pivot-distance index (based on Jagadish et al., "iDistance", 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. A pivot's vectors are sorted
by distance and partitioned into size-bounded *shells*, one per task, and each shell into *annuli*. The
triangle inequality gives an upper bound on the scores in an annulus, so a query scans annuli by
descending bound and stops when no bound reaches its k-th score. Pivots are probed in waves, nearest
first, and pivots that cannot improve a query's current top-k are pruned.

Vectors are integers, so scores and ties are exact. Pruning depends on how clustered the data is;
on uniform high-dimensional data the search degrades to a blocked brute-force scan.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm.batches import iter_chunks, members
from cartloom.llm.columns import let
from cartloom.operators.ranking import with_row_number, top_k
from cartloom.storage.scratch import materialize

# Each wave multiplies the total number of pivots covered by this factor.
WAVE_GROWTH = 8
QUERIES_PER_TASK = 32_768
QUERIES_PER_BLOCK = 1024

_NO_SCORE = np.iinfo(np.int64).min
_MAX_SQUARED_NORM = 2.0**62
_CLUSTERING_STEPS = 5


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to the bigint ``floor(scale * x)``, or null if ``x`` is null, non-finite or too large."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < _MAX_SQUARED_NORM, F.floor(scaled))

    return F.transform(vector, quantize_component)


class Annuli(NamedTuple):
    """Bounds for groups of vectors: inner and outer radius around a pivot, and maximum norm (``longest``)."""

    pivots: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and annulus.

        A vector is at least ``gap`` from the query, and 2 q.x = |q|^2 + |x|^2 - |q - x|^2. A second bound is
        q.x <= q.p + |q| |x - p|. The added tolerance covers floating-point rounding.
        """
        norms = _norms(queries)[:, None]
        distances = _pairwise_distances(queries, self.pivots)
        gap = np.maximum(0, np.maximum(self.inner - distances, distances - self.outer))
        distance_bound = (norms**2 + self.longest**2 - gap**2) / 2
        radius_bound = _inner_products(queries, self.pivots) + norms * self.outer
        return (
            np.minimum(distance_bound, radius_bound)
            + 1e-6 * (norms + self.longest + _norms(self.pivots)) ** 2
        )


@dataclass(frozen=True, eq=False)
class PivotIndex:
    """Vector index. ``entries`` holds each vector's ``pivot``, ``radius`` and ``shell``; the arrays are per pivot."""

    entries: DataFrame
    cells: Annuli
    shell_counts: np.ndarray
    annulus_size: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        vectors_per_pivot: int = 2048,
        max_pivots: int = 1024,
        sample_size: int = 16_384,
        shell_size: int = 32_768,
        annulus_size: int = 512,
    ) -> "PivotIndex":
        """Build an index over the valid rows of ``vec_id`` and ``vector``, an integer array.

        Pivots are fitted on the ``sample_size`` rows with the smallest id hashes and affect only performance.
        Rows are dropped if the id, the vector or a component is null, or if the norm is large enough
        for a score to overflow a bigint. Duplicate ids are resolved by keeping the smallest vector.
        Shorter vectors are zero-padded. Identical vectors can span multiple shells.
        """
        vectors = materialize(_filter_valid_vectors(vectors))
        count, n_dims = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        sample = (
            vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).toArrow()
        )
        pivot_count = min(max_pivots, math.ceil(count / vectors_per_pivot))
        pivots = _fit_pivots(_to_matrix(sample["vector"], n_dims or 1), pivot_count)

        @F.arrow_udf("pivot bigint, radius double")
        def nearest_pivot(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in columns:
                for rows in iter_chunks(column, QUERIES_PER_BLOCK * pivots.shape[1]):
                    distances = _pairwise_distances(
                        _to_matrix(column[rows], pivots.shape[1]), pivots
                    )
                    key = [distances.argmin(axis=1), distances.min(axis=1)]
                    yield pa.StructArray.from_arrays(key, ["pivot", "radius"])

        keyed = materialize(
            vectors.withColumn("key", nearest_pivot("vector")).select(
                "vec_id", "vector", "key.*"
            )
        )
        ranked = with_row_number(keyed, ["radius", "vec_id"], "position", ["pivot"])
        shell = F.floor((F.col("position") - 1) / shell_size)
        entries = materialize(ranked.withColumn("shell", shell).drop("position"))
        pivot_stats = np.zeros((4, len(pivots)))
        agg_exprs = [
            F.min("radius"),
            F.max("radius"),
            F.sqrt(F.max(_squared_norm(F.col("vector")))),
            F.max("shell") + 1,
        ]
        for pivot, *stats in entries.groupBy("pivot").agg(*agg_exprs).collect():
            pivot_stats[:, pivot] = stats
        return cls(
            entries,
            Annuli(pivots, *pivot_stats[:3]),
            pivot_stats[3].astype(np.int64),
            annulus_size,
        )

    def search(self, queries: DataFrame, k: int, exclude_own: bool = True) -> DataFrame:
        """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Queries have the same schema and validation rules as indexed rows. Ties are broken by ascending
        ``vec_id``. With ``exclude_own``, matches on the query's own id are excluded. The result is empty
        if the index is empty or there are no queries.
        """
        if k < 1:
            raise ValueError("k must be positive.")
        queries = materialize(
            _filter_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
        )
        lanes = max(1, math.ceil(queries.count() / QUERIES_PER_TASK))
        candidates = self._visit(
            queries.withColumn("floor", F.lit(_NO_SCORE)),
            range(1),
            lanes,
            k,
            exclude_own,
        )
        n_visited = 1
        while True:
            top_matches = materialize(
                top_k(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
            )
            if n_visited >= len(self.shell_counts):
                return top_matches.select(
                    "query_id", F.col("rank_no").alias("rank"), "vec_id", "score"
                )
            thresholds = top_matches.filter(F.col("rank_no") == k).select(
                "query_id", F.col("score").alias("floor")
            )
            wave = range(n_visited, n_visited * WAVE_GROWTH)
            new_candidates = self._visit(
                queries.join(thresholds, "query_id", "left"),
                wave,
                lanes,
                k,
                exclude_own,
            )
            candidates = top_matches.drop("rank_no").union(new_candidates)
            n_visited = wave.stop

    def _visit(
        self, queries: DataFrame, wave: range, lanes: int, k: int, exclude_own: bool
    ) -> DataFrame:
        """Probe pivots whose distance rank is in ``wave`` for each query's top matches scoring at least ``floor``."""
        cells = self.cells
        shell_counts = self.shell_counts
        annulus_size = self.annulus_size

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), QUERIES_PER_BLOCK):
                    yield from _probes(
                        batch.slice(start, QUERIES_PER_BLOCK), cells, shell_counts, wave
                    )

        def search_shell(probes: pa.Table, shell: pa.Table) -> pa.Table:
            matches = [np.empty((3, 0), np.int64)]
            if len(probes):
                pivot = cells.pivots[shell["pivot"][0].as_py()]
                matches += _search_shell(
                    probes, shell.sort_by("radius"), pivot, annulus_size, k, exclude_own
                )
            return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])

        routed = queries.select(
            "query_id", "vector", F.coalesce("floor", F.lit(_NO_SCORE)).alias("floor")
        ).mapInArrow(
            route_queries,
            "query_id bigint, vector array<bigint>, floor bigint, pivot bigint, shells bigint",
        )
        routed = routed.withColumn(
            "shell", F.explode(F.sequence(F.lit(0), F.col("shells") - 1))
        ).drop("shells")
        probes = routed.withColumn(
            "lane", F.pmod(F.hash("query_id"), F.lit(lanes))
        ).groupBy("pivot", "shell", "lane")
        shells = self.entries.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))
        )
        cogrouped = probes.cogroup(shells.groupBy("pivot", "shell", "lane"))
        return cogrouped.applyInArrow(
            search_shell, "query_id bigint, vec_id bigint, score bigint"
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by id. A null component makes the norm null, so the norm check rejects it."""
    vector = F.col("vector").cast("array<bigint>")
    validated = let(
        vector, lambda vec: F.when(_squared_norm(vec) < _MAX_SQUARED_NORM, vec)
    )
    rows = vectors.select(F.col("vec_id").cast("bigint"), validated.alias("vector"))
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector")).dropna()


def _squared_norm(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _to_matrix(column: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Stack vectors as zero-padded rows. Components beyond ``n_dims`` would only multiply zeros, so are truncated."""
    row, position = members(pc.list_value_length(column).to_numpy())
    matrix = np.zeros((len(column), n_dims), np.int64)
    in_bounds = position < n_dims
    matrix[row[in_bounds], position[in_bounds]] = pc.list_flatten(column).to_numpy()[
        in_bounds
    ]
    return matrix


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, using the much faster float64 path when all sums fit in 53 bits."""
    if _norms(left).max(initial=0) * _norms(right).max(initial=0) < 2.0**52:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances from exact inner products, so results do not depend on batching."""
    return np.sqrt(
        np.maximum(
            _norms(left)[:, None] ** 2
            + _norms(right) ** 2
            - 2.0 * _inner_products(left, right),
            0,
        )
    )


def _fit_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit distinct integer pivots with a few k-means iterations. Return only the origin if the sample is empty."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]), np.int64)
    pivots = np.unique(sample[:count], axis=0)
    blocks = np.array_split(sample, math.ceil(len(sample) / QUERIES_PER_BLOCK))
    for _ in range(_CLUSTERING_STEPS):
        assignments = np.concatenate(
            [_pairwise_distances(block, pivots).argmin(axis=1) for block in blocks]
        )
        centroids = [
            sample[assignments == pivot].mean(axis=0)
            for pivot in np.unique(assignments)
        ]
        pivots = np.unique(np.rint(centroids).astype(np.int64), axis=0)
    return pivots


def _probes(
    queries: pa.RecordBatch, cells: Annuli, shell_counts: np.ndarray, wave: range
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per pivot with the queries that reach it in this wave and whose top-k it could improve."""
    vectors = _to_matrix(queries["vector"], cells.pivots.shape[1])
    ranks = (
        _pairwise_distances(vectors, cells.pivots)
        .argsort(axis=1, kind="stable")
        .argsort(axis=1)
    )
    can_improve = (cells.ceilings(vectors) >= queries["floor"].to_numpy()[:, None]) & (
        shell_counts > 0
    )
    should_probe = (ranks >= wave.start) & (ranks < wave.stop) & can_improve
    for pivot in np.flatnonzero(should_probe.any(axis=0)):
        batch = queries.filter(should_probe[:, pivot])
        batch = batch.append_column("pivot", pa.repeat(pivot, len(batch)))
        yield batch.append_column("shells", pa.repeat(shell_counts[pivot], len(batch)))


def _search_shell(
    probes: pa.Table,
    shell: pa.Table,
    pivot: np.ndarray,
    annulus_size: int,
    k: int,
    exclude_own: bool,
) -> Iterator[np.ndarray]:
    """Yield query ids, vector ids and scores of the top-k matches in a shell, which must be sorted by radius."""
    ids = shell["vec_id"].to_numpy()
    vectors = _to_matrix(shell["vector"], len(pivot))
    radii = shell["radius"].to_numpy()
    starts = np.arange(0, len(ids), annulus_size)
    outer_radii = np.maximum.reduceat(radii, starts)
    max_norms = np.maximum.reduceat(_norms(vectors), starts)
    annuli = Annuli(pivot[None, :], radii[starts], outer_radii, max_norms)

    for block in probes.to_batches(QUERIES_PER_BLOCK):
        query_ids = block["query_id"].to_numpy()
        thresholds = block["floor"].to_numpy()
        queries = _to_matrix(block["vector"], len(pivot))
        upper_bounds = annuli.ceilings(queries)
        best_scores = np.full((len(block), k), _NO_SCORE)
        best_ids = np.zeros((len(block), k), np.int64)
        for next_annuli in np.argsort(-upper_bounds, axis=1).T:
            is_active = upper_bounds[np.arange(len(block)), next_annuli] >= np.maximum(
                thresholds, best_scores[:, -1]
            )
            if not is_active.any():
                break
            for annulus in np.unique(next_annuli[is_active]):
                mask = is_active & (next_annuli == annulus)
                span = slice(starts[annulus], starts[annulus] + annulus_size)
                scores = _inner_products(queries[mask], vectors[span])
                if exclude_own:
                    scores[query_ids[mask, None] == ids[span]] = _NO_SCORE
                candidate_ids = np.hstack(
                    [best_ids[mask], np.broadcast_to(ids[span], scores.shape)]
                )
                best_scores[mask], best_ids[mask] = _best(
                    np.hstack([best_scores[mask], scores]), candidate_ids, k
                )
        row, rank = np.nonzero(
            (best_scores > _NO_SCORE) & (best_scores >= thresholds[:, None])
        )
        yield np.vstack([query_ids[row], best_ids[row, rank], best_scores[row, rank]])


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` scores and their ids, highest first, breaking ties by ascending id."""
    row, column = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, [-k]])
    scores = scores[row, column]
    ids = ids[row, column]
    top_indices = np.lexsort((ids, ~scores, row))[
        np.flatnonzero(np.diff(row, prepend=-1))[:, None] + np.arange(k)
    ]
    return scores[top_indices], ids[top_indices]
