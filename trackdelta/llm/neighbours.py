"""Approximate nearest neighbour search by cosine similarity, using a few stable projections (Sun et al., 2014).

Unit vectors are projected onto m Gaussian directions and indexed by a kd-tree. The squared projected distance of a
pair is its true squared distance times a chi-square variable with m degrees of freedom. A search verifies candidates
in order of projected distance, and stops once any point as close as the current k-th best would have been found with
the requested confidence.

The top levels of the tree partition the space into cells, and the subtrees below are distributed across tasks as
shards. A query searches its home cell first and the nearest cells next. The results so far set a search radius, and
the query is routed only to cells within that radius.

The stopping test bounds the probability of missing each true neighbour, regardless of the data distribution. The cost
does depend on the data: it is low when neighbours are well separated from other points, and approaches a full scan
when all points are roughly equidistant. Use :func:`measure_search_cost` to measure it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    get,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from trackdelta.llm.kdtree import (
    KdTree,
    TreePartitioner,
    box_distances,
    split_into_leaves,
)
from trackdelta.operators.joins import broadcast_if_small, lookup_join, union_by_name
from trackdelta.operators.ranking import top_k
from trackdelta.session import get_shuffle_partitions
from trackdelta.sources.scratch import materialise, materialise_with_metrics, release

# Target number of vector components per index shard and per query block.
SHARD_VALUES = 1 << 20
BLOCK_VALUES = 1 << 22

# Cell bounding boxes are the only index data held outside the shards. Past this limit, cells get more shards instead.
MAX_CELLS = 4096
SAMPLE_ROWS_PER_CELL = 64

# A query near a cell boundary may have no close match in its home cell. Search this many of the nearest cells to
# tighten its radius before fanning out to the rest.
_NEAR_CELLS = 4
# Re-evaluate the stopping test after this many candidates, and then each time the verified count doubles.
_INITIAL_VERIFY_COUNT = 16
# Tolerance in the stopping test, so that floating-point error cannot hide a tie.
_ROUNDING_TOLERANCE = 1e-12

_QUERY_SCHEMA = "vec_id bigint, vector array<double>, dimension int, point array<double>, shard bigint"
_RESULT_SCHEMA = "ids array<bigint>, scores array<double>, n_verified bigint"


@dataclass(frozen=True)
class ProjectionIndex:
    """A distributed kd-tree: ``top`` maps points to cells, and ``rows`` stores the subtrees.

    ``cells`` holds each cell's bounding box (``low``, ``high``) and shard range (``first_shard``, ``n_shards``).
    ``rows`` holds every valid vector with its ``shard``, its projected ``point``, its ``leaf`` in that shard's tree,
    and ``copy``, its 0-based rank by id among identical vectors in the shard.
    """

    rows: DataFrame
    top: TreePartitioner
    cells: pa.Table
    n_projections: int
    seed: int

    @property
    def n_shards(self) -> int:
        return sum(self.cells["n_shards"].to_pylist())


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return the chi-square quantile at ``probability``, by bisection on the gamma series of the CDF."""

    def cdf(value: float) -> float:
        powers = (degrees / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 100.0 + 4 * degrees
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _to_vectors_and_norms(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled vectors and their norms. Scaling by a power of two prevents overflow and preserves cosines."""
    vectors = _to_matrix(list_array)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _squared_search_radius(score: float, quantile: float) -> float:
    """Return the squared projected radius that contains a vector with this cosine, at the quantile's confidence."""
    return quantile * (2 - 2 * score + _ROUNDING_TOLERANCE)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep finite, non-zero vectors with a non-null id, deduplicated to one ``vector`` per ``vec_id``."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )


def _project_vectors(vectors: DataFrame, n_projections: int, seed: int) -> DataFrame:
    @arrow_udf("array<double>")
    def project(list_array: pa.Array) -> pa.Array:
        dimensions = pc.list_value_length(list_array).to_numpy()
        points = np.empty((len(list_array), n_projections))
        for dimension in np.unique(dimensions):
            scaled, norms = _to_vectors_and_norms(
                list_array.filter(dimensions == dimension)
            )
            directions = np.random.default_rng(seed).standard_normal(
                (dimension, n_projections)
            )
            # Unlike matmul, einsum rounds a row identically regardless of the batch it is in.
            points[dimensions == dimension] = (
                np.einsum("ij,jk->ik", scaled, directions) / norms[:, None]
            )
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1) * n_projections, points.ravel()
        )

    return vectors.withColumns(
        {"dimension": size("vector"), "point": project("vector")}
    )


def _cell(partitioner: TreePartitioner) -> Column:
    @arrow_udf("bigint")
    def find_cells(points: pa.Array) -> pa.Array:
        return pa.array(partitioner.cells_of(_to_matrix(points)))

    return find_cells("point")


def _with_shard_ranges(df: DataFrame, cells: pa.Table) -> DataFrame:
    ranges_df = df.sparkSession.createDataFrame(
        cells.select(["cell", "first_shard", "n_shards"])
    )
    return df.join(broadcast_if_small(ranges_df, len(cells)), "cell")


def _assign_home_shards(
    points: DataFrame, partitioner: TreePartitioner, cells: pa.Table
) -> DataFrame:
    """Assign each point a ``shard`` in its own cell. Hashing the id spreads a skewed cell across all its shards."""
    shard = col("first_shard") + pmod(xxhash64("vec_id"), col("n_shards"))
    with_ranges_df = _with_shard_ranges(
        points.withColumn("cell", _cell(partitioner)), cells
    )
    return with_ranges_df.select(*points.columns, shard.alias("shard"))


def _compute_cell_stats(
    points: DataFrame,
    partitioner: TreePartitioner,
    n_projections: int,
    shard_values: int,
) -> pa.Table:
    """Compute each cell's bounding box and allocate it a range of shards in proportion to its size."""
    coordinates = [col("point")[axis] for axis in range(n_projections)]
    stats_df = (
        points.withColumn("cell", _cell(partitioner))
        .groupBy("cell")
        .agg(
            array(*map(F.min, coordinates)).alias("low"),
            array(*map(F.max, coordinates)).alias("high"),
            greatest(F.round(F.sum("dimension") / shard_values), lit(1))
            .cast("bigint")
            .alias("n_shards"),
        )
    )
    cells = stats_df.toArrow().sort_by("cell")
    n_shards = cells["n_shards"].to_numpy()
    return cells.append_column("first_shard", pa.array(n_shards.cumsum() - n_shards))


def build_index(
    vectors: DataFrame,
    n_projections: int = 10,
    leaf_rows: int = 128,
    shard_values: int = SHARD_VALUES,
    seed: int = 0,
    max_cells: int = MAX_CELLS,
) -> ProjectionIndex:
    """Build an index over the ``embedding`` of every ``vec_id``.

    The space is split into at most ``max_cells`` cells. The splits are fitted on a sample of about
    ``SAMPLE_ROWS_PER_CELL`` points per cell, capped at twice that. Bounding boxes and cell sizes are computed from all
    rows, and an oversized cell is spread across several shards.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or contain a null or non-finite
    component. Duplicate ids are deduplicated by keeping the minimum vector. Other columns are not read.
    """

    def build_shard_tree(rows: pa.Table) -> pa.Table:
        group_ids = np.unique(_to_matrix(rows["vector"]), axis=0, return_inverse=True)[
            1
        ].ravel()
        order = np.lexsort((rows["vec_id"].to_numpy(), group_ids))
        rows = rows.take(order)
        group_ids = group_ids[order]
        rows = rows.append_column(
            "copy",
            pa.array(np.arange(len(group_ids)) - group_ids.searchsorted(group_ids)),
        )
        return rows.append_column(
            "leaf", pa.array(split_into_leaves(_to_matrix(rows["point"]), leaf_rows))
        )

    points = _project_vectors(_filter_valid_vectors(vectors), n_projections, seed)
    points, metrics = materialise_with_metrics(
        points, count=count("*"), values=F.sum("dimension")
    )
    n_cells = min(math.ceil((metrics["values"] or 1) / shard_values), max_cells)
    sample_rows = n_cells * SAMPLE_ROWS_PER_CELL
    id_hash = xxhash64("vec_id", lit(seed))
    sample = (
        points.filter(pmod(id_hash, lit(metrics["count"] or 1)) < sample_rows)
        .select("point")
        .limit(2 * sample_rows)
    )
    partitioner = TreePartitioner(
        pc.list_flatten(sample.toArrow()["point"])
        .to_numpy()
        .reshape(-1, n_projections),
        n_cells,
    )

    cells = _compute_cell_stats(points, partitioner, n_projections, shard_values)
    shards = _assign_home_shards(points, partitioner, cells).groupBy(
        "dimension", "shard"
    )
    index_df = materialise(
        shards.applyInArrow(
            build_shard_tree, f"{_QUERY_SCHEMA}, copy bigint, leaf bigint"
        )
    )
    release(points)
    return ProjectionIndex(index_df, partitioner, cells, n_projections, seed)


class _Shard:
    """A single index shard, loaded into a task's memory."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("vec_id")
        self.ids = rows["vec_id"].to_numpy()
        self.vectors, self.norms = _to_vectors_and_norms(rows["vector"])
        self.tree = KdTree(_to_matrix(rows["point"]), rows["leaf"].to_numpy())

    def search(
        self,
        vector: np.ndarray,
        norm: float,
        point: np.ndarray,
        min_score: float,
        k: int,
        quantile: float,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and cosines of the top ``k`` candidates, and the number of candidates verified.

        Verification ends once the stopping test is met. ``min_score`` is the k-th best cosine known from other shards.
        """
        ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        n_verified = 0
        for candidates, distances in self.tree.nearest_first(point):
            while len(candidates):
                n_in_radius = distances.searchsorted(
                    _squared_search_radius(min_score, quantile), "right"
                )
                if not (
                    n_batch := min(max(n_verified, _INITIAL_VERIFY_COUNT), n_in_radius)
                ):
                    return ids, scores, n_verified
                rows = candidates[:n_batch]
                candidates = candidates[n_batch:]
                distances = distances[n_batch:]
                n_verified = n_verified + n_batch
                cosines = np.einsum(
                    "ij,j->i", self.vectors.take(rows, axis=0), vector
                ) / (self.norms[rows] * norm)
                mask = cosines >= min_score - _ROUNDING_TOLERANCE
                ids = np.concatenate([ids, self.ids[rows[mask]]])
                scores = np.concatenate([scores, cosines[mask]])
                top_indices = np.lexsort((ids, -scores))[:k]
                ids = ids[top_indices]
                scores = scores[top_indices]
                if len(scores) == k:
                    min_score = max(min_score, scores[-1])
        return ids, scores, n_verified


def _search_shards(
    index: ProjectionIndex,
    routed: DataFrame,
    k: int,
    quantile: float,
    block_values: int,
) -> DataFrame:
    """Run each query against the ``shard`` it was routed to. A task holds one shard and one query block at a time.

    A shard is shuffled once per query block, so shards without queries are skipped and only hot shards are replicated.
    """

    def search_block(shard_rows: pa.Table, block: pa.Table) -> pa.Table:
        results = [([], [], 0)] * len(block)
        if len(shard_rows) and len(block):
            shard = _Shard(shard_rows)
            queries = zip(
                *_to_vectors_and_norms(block["vector"]),
                _to_matrix(block["point"]),
                block["to_beat"].to_numpy(),
            )
            results = [shard.search(*query, k, quantile) for query in queries]
        result_types = {
            "ids": pa.list_(pa.int64()),
            "scores": pa.list_(pa.float64()),
            "n_verified": pa.int64(),
        }
        for i, (name, data_type) in enumerate(result_types.items()):
            block = block.append_column(
                name, pa.array([result[i] for result in results], data_type)
            )
        return block.drop_columns(["to_beat", "block"])

    block_counts = materialise(
        routed.groupBy("shard").agg(
            ceil(F.sum("dimension") / block_values).alias("n_blocks")
        )
    )

    def group_by_block(df: DataFrame, block: Column):
        df = lookup_join(
            df, broadcast_if_small(block_counts, index.n_shards), "shard"
        ).withColumn("block", block)
        group_keys = ["dimension", "shard", "block"]
        return (
            df.drop("n_blocks")
            .repartition(get_shuffle_partitions(df.sparkSession), *group_keys)
            .groupBy(*group_keys)
        )

    # Identical vectors tie on score, so only the first k copies can appear in any result.
    shards = group_by_block(
        index.rows.filter(col("copy") < k),
        explode(sequence(lit(0), col("n_blocks") - 1)),
    )
    blocks = group_by_block(routed, pmod(xxhash64("vec_id", "shard"), col("n_blocks")))
    return shards.cogroup(blocks).applyInArrow(
        search_block, f"{_QUERY_SCHEMA}, {_RESULT_SCHEMA}"
    )


def _route_to_other_shards(
    index: ProjectionIndex, queries: DataFrame, cell_ranks: slice, quantile: float
) -> DataFrame:
    """Explode each query to one row per shard in the cells within its search radius, excluding its ``home`` shard.

    Only cells whose rank by distance from the query falls in ``cell_ranks`` are considered.
    """
    cells = index.cells

    @arrow_udf("array<bigint>")
    def find_cells_in_radius(points: pa.Array, min_scores: pa.Array) -> pa.Array:
        cell_ids = cells["cell"].to_numpy()
        lows = _to_matrix(cells["low"])
        highs = _to_matrix(cells["high"])
        matches = []
        for point, radius in zip(
            _to_matrix(points), _squared_search_radius(min_scores.to_numpy(), quantile)
        ):
            distances = box_distances(point, lows, highs)
            candidates = np.argsort(distances, kind="stable")[cell_ranks]
            matches.append(cell_ids[candidates[distances[candidates] <= radius]])
        return pa.array(matches, pa.list_(pa.int64()))

    query_cells = _with_shard_ranges(
        queries.withColumn("cell", explode(find_cells_in_radius("point", "to_beat"))),
        cells,
    )
    shards = sequence("first_shard", col("first_shard") + col("n_shards") - 1)
    routed = query_cells.withColumn("shard", explode(shards)).filter("shard != home")
    return routed.select("vec_id", "vector", "dimension", "point", "shard", "to_beat")


def _search_shards_in_phases(
    index: ProjectionIndex,
    queries: DataFrame,
    k: int,
    quantile: float,
    block_values: int,
) -> DataFrame:
    """Search the home shard, then the nearest cells, then the rest, tightening the search radius between phases."""
    run_phase = partial(
        _search_shards, index, k=k, quantile=quantile, block_values=block_values
    )
    kth_best = get("scores", k - 1)
    unbounded = lit(-math.inf)
    home_df = run_phase(queries.withColumn("to_beat", unbounded))
    if index.n_shards <= 1:
        return home_df
    home_df = materialise(home_df)
    pending_df = home_df.withColumns(
        {"home": col("shard"), "to_beat": coalesce(kth_best, unbounded)}
    )
    near_df = run_phase(
        _route_to_other_shards(index, pending_df, slice(_NEAR_CELLS), quantile)
    )
    if len(index.cells) <= _NEAR_CELLS:
        return union_by_name([home_df, near_df])
    near_df = materialise(near_df)
    pending_df = lookup_join(
        pending_df,
        near_df.groupBy("vec_id").agg(F.max(kth_best).alias("nearby")),
        "vec_id",
        "left",
    )
    pending_df = pending_df.withColumn("to_beat", greatest("to_beat", "nearby"))
    return union_by_name(
        [
            home_df,
            near_df,
            run_phase(
                _route_to_other_shards(
                    index, pending_df, slice(_NEAR_CELLS, None), quantile
                )
            ),
        ]
    )


def _search_distinct_queries(
    index: ProjectionIndex,
    queries: DataFrame,
    k: int,
    confidence: float,
    block_values: int,
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate queries by vector and search once per distinct vector.

    Returns a mapping from each ``query_id`` to its representative query (``leader``), and the per-shard results of the
    representatives. Each search fetches ``k + 1`` neighbours, since one of them may be the query itself.
    """
    if k < 1 or not 0 < confidence < 1:
        raise ValueError("k must be positive, and confidence between 0 and 1")
    quantile = chi_square_quantile(confidence, index.n_projections)
    valid_df = materialise(_filter_valid_vectors(queries))
    distinct_df = (
        valid_df.groupBy("vector")
        .agg(F.min("vec_id").alias("vec_id"))
        .select("vec_id", "vector")
    )
    distinct_df = materialise(
        _assign_home_shards(
            _project_vectors(distinct_df, index.n_projections, index.seed),
            index.top,
            index.cells,
        )
    )
    shard_results = _search_shards_in_phases(
        index, distinct_df, k + 1, quantile, block_values
    )
    leader_id = col("vec_id").alias("leader")
    query_mapping = lookup_join(
        valid_df.toDF("query_id", "vector"),
        distinct_df.select(leader_id, "vector"),
        "vector",
    ).drop("vector")
    return query_mapping, shard_results.select(leader_id, "ids", "scores", "n_verified")


def search(
    index: ProjectionIndex,
    queries: DataFrame,
    k: int,
    confidence: float = 0.98,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (cosine similarity).

    Each true neighbour is found with probability at least ``confidence``. ``queries`` are validated and deduplicated as
    in :func:`build_index`. A query is compared only with vectors of the same dimension, excluding its own id, and gets
    all of them if there are fewer than ``k``. Ties are broken by the smaller id. The result is empty if there are no
    queries or no indexed vectors.
    """
    query_mapping, shard_results = _search_distinct_queries(
        index, queries, k, confidence, block_values
    )
    nearest_first = [desc("score"), "vec_id"]
    candidates = shard_results.select(
        "leader", inline(arrays_zip("ids", "scores"))
    ).toDF("leader", "vec_id", "score")
    neighbours = lookup_join(
        query_mapping, top_k(candidates, ["leader"], nearest_first, k + 1), "leader"
    ).filter("vec_id != query_id")
    return top_k(neighbours, ["query_id"], nearest_first, k, "rank").select(
        "query_id", "rank", "vec_id", "score"
    )


def measure_search_cost(
    index: ProjectionIndex,
    queries: DataFrame,
    k: int,
    confidence: float = 0.98,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the cost of :func:`search` per ``query_id``: ``n_shards`` searched and ``n_verified`` vectors.

    Run it on a few queries to tune the number of projections and the confidence for a table. Identical queries share
    one search, and each reports its full cost. Queries that :func:`search` drops as invalid are omitted.
    """
    query_mapping, shard_results = _search_distinct_queries(
        index, queries, k, confidence, block_values
    )
    costs = shard_results.groupBy("leader").agg(
        count("*").alias("n_shards"), F.sum("n_verified").alias("n_verified")
    )
    return lookup_join(query_mapping, costs, "leader").drop("leader")
