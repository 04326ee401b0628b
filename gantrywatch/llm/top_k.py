"""Exact top-k inner product search using histogram-based selection.

Queries and vectors are hash-partitioned into blocks of bounded size, and each task scores one *tile*: a query
block against a vector block. Raw scores are not shuffled. Instead, each pass emits a per-query histogram over the
range known to contain the kth score. The summed histograms narrow that range to one bin, and this repeats until it
is a single value. A final pass emits only the scores at or above that threshold.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gantrywatch.llm.arrays import (
    as_numpy,
    flatten_lists,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from gantrywatch.llm.tables import Workspace, with_surrogate_key, stored

DEFAULT_BINS = 256
DEFAULT_BLOCK_VALUES = 1 << 20

_SCORE_BATCH_SIZE = 1 << 19
_SCORE_LIMIT = 2**61


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of ``floor(scale * x)`` for each component of ``embedding``.

    Embeddings that are null or have a null, infinite or NaN component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return embeddings.where(is_finite).select("vec_id", vector.alias("vector"))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    bins: int = DEFAULT_BINS,
    block_values: int = DEFAULT_BLOCK_VALUES,
) -> DataFrame:
    """Return each query's ``k`` highest inner products: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and a ``vector`` of integers; other columns are ignored. Vectors with the
    query's own id are excluded, and if fewer than ``k`` remain, all are returned. Ties are broken by the smaller id.
    Rows with a null id or vector are dropped, duplicate rows are kept, and shorter vectors are zero-padded. Empty
    input gives an empty result. Scores beyond 2**61 raise an error.

    A block holds up to about ``block_values`` components. Larger blocks mean less shuffling and longer tasks.
    """
    if k < 1 or bins < 2:
        raise ValueError("The search needs a k of at least 1 and at least 2 bins.")
    with Workspace(vectors.sparkSession) as workspace:
        vectors = workspace.store(_add_norms(vectors))
        count, max_dim, max_norm = vectors.agg(
            F.count("*"), F.max(F.size("vector")), F.max("norm")
        ).first()
        block_join = _BlockCrossJoin(
            vectors, count, max(1, block_values // max(1, max_dim or 0))
        )

        # By Cauchy-Schwarz, no inner product exceeds the product of the norms. The margin covers rounding error.
        score_bound = F.least(
            F.col("norm") * (max_norm or 0.0) * 1.001 + 1, F.lit(float(_SCORE_LIMIT))
        ).cast("long")
        initial_range = {
            "low": -score_bound,
            "high": score_bound,
            "above": F.lit(0).cast("long"),
        }
        state = workspace.store(
            with_surrogate_key(_add_norms(queries), "vec_id", "vector").withColumns(
                initial_range
            )
        )
        while num_unconverged := state.where("low < high").count():
            histograms = block_join.apply(
                state.where("low < high"),
                num_unconverged,
                lambda query_block, vector_block: _compute_tile_histograms(
                    query_block, vector_block, k, bins
                ),
                "key long, low long, high long, count long",
            )
            state = workspace.store(_narrow_score_ranges(state, histograms, k))

        schema = "key long, query_id long, vec_id long, score long"
        candidates = block_join.apply(
            state,
            state.count(),
            lambda left, right: _select_tile_candidates(left, right, k),
            schema,
        )
        rank = F.row_number().over(
            Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return stored(ranked.where(F.col("rank") <= k), "neighbours")


def _add_norms(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    sum_of_squares = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.withColumn("norm", F.sqrt(sum_of_squares)).dropna()


class _BlockCrossJoin:
    """Cogroups every query block with every vector block."""

    def __init__(self, vectors: DataFrame, count: int, rows_per_block: int):
        self._block_rows = rows_per_block
        self._blocks = max(
            count // rows_per_block + 1,
            vectors.sparkSession.sparkContext.defaultParallelism,
        )
        self._vectors = vectors.select(
            "vec_id", "vector", _block_id(self._blocks).alias("vector_block")
        )

    def apply(
        self, queries: DataFrame, count: int, tile_fn: Callable, schema: str
    ) -> DataFrame:
        num_query_blocks = count // self._block_rows + 1
        tile_keys = ("query_block", "vector_block")
        left = queries.withColumns(
            {
                "query_block": _block_id(num_query_blocks),
                "vector_block": _explode_block_ids(self._blocks),
            }
        )
        right = self._vectors.withColumn(
            "query_block", _explode_block_ids(num_query_blocks)
        )
        return (
            left.groupBy(*tile_keys)
            .cogroup(right.groupBy(*tile_keys))
            .applyInArrow(tile_fn, schema)
        )


def _block_id(num_blocks: int) -> Column:
    return F.pmod(F.hash("vec_id", "vector"), F.lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _narrow_score_ranges(state: DataFrame, histograms: DataFrame, k: int) -> DataFrame:
    """Narrow each range to the bin with the kth score (the lowest, if fewer). ``above`` counts scores above the bin."""
    totals = histograms.groupBy("key", "low", "high").agg(F.sum("count").alias("count"))
    count_above = F.sum("count").over(
        Window.partitionBy("key").orderBy(F.desc("low"))
    ) - F.col("count")
    bins = totals.join(state.select("key", "above"), "key").withColumn(
        "above", F.col("above") + count_above
    )
    kth_bins = (
        bins.where(F.col("above") < k)
        .groupBy("key")
        .agg(F.min(F.struct("low", "high", "above")).alias("bin"))
    )
    converged_range = F.struct("low", F.col("low").alias("high"), "above")
    narrowed = state.join(kth_bins, "key", "left").withColumn(
        "bin", F.coalesce("bin", converged_range)
    )
    return narrowed.select("key", "vec_id", "vector", "bin.*")


def _compute_tile_histograms(
    queries: pa.Table, vectors: pa.Table, k: int, bins: int
) -> pa.Table:
    """Return a tile's non-empty bins per query, pruning those below the bin where this tile alone completes the top k."""
    low, high, above = (as_numpy(queries[name]) for name in ("low", "high", "above"))
    bin_width = (high - low) // bins + 1
    counts = np.zeros((len(queries), bins), np.int64)
    for batch, scores in _scores(queries, vectors):
        for query_idx, row in enumerate(scores, batch.start):
            # Out-of-range scores go into an underflow or overflow bin.
            bin_indices = np.clip(row, low[query_idx] - 1, high[query_idx] + 1) - (
                low[query_idx] - bin_width[query_idx]
            )
            bin_indices //= bin_width[query_idx]
            bin_indices[row > high[query_idx]] = bins + 1
            counts[query_idx] = np.bincount(bin_indices, minlength=bins + 2)[1:-1]
    count_above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
    query_idx, bin_idx = np.nonzero((counts > 0) & (above[:, None] + count_above < k))
    bin_low = low[query_idx] + bin_idx * bin_width[query_idx]
    bin_high = np.minimum(bin_low + bin_width[query_idx] - 1, high[query_idx])
    return pa.table(
        {
            "key": queries["key"].take(query_idx),
            "low": bin_low,
            "high": bin_high,
            "count": counts[query_idx, bin_idx],
        }
    )


def _select_tile_candidates(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Return a tile's scores above each query's kth score, plus enough ties to fill the top k, smallest ids first."""
    vectors = vectors.sort_by("vec_id")
    threshold = as_numpy(queries["low"])
    max_ties = k - as_numpy(queries["above"])
    candidates = [np.empty((3, 0), np.int64)]
    for batch, scores in _scores(queries, vectors):
        row, vector_idx = np.nonzero(scores >= threshold[batch, None])
        hits = np.stack([batch.start + row, vector_idx, scores[row, vector_idx]])
        ties = np.flatnonzero(hits[2] == threshold[hits[0]])
        is_excess = (
            concat_ranges(0, np.diff(run_offsets(hits[0, ties])))
            >= max_ties[hits[0, ties]]
        )
        candidates.append(np.delete(hits, ties[is_excess], axis=1))
    query_idx, vector_idx, score = np.concatenate(candidates, axis=1)
    ids = {
        "query_id": queries["vec_id"].take(query_idx),
        "vec_id": vectors["vec_id"].take(vector_idx),
    }
    return pa.table({"key": queries["key"].take(query_idx), **ids, "score": score})


def _scores(queries: pa.Table, vectors: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield a tile's scores in batches of queries. Self-matches get a sentinel score below every search range."""
    query_matrix, vector_matrix = _to_matrix(queries["vector"]), _to_matrix(
        vectors["vector"]
    )
    dim = min(query_matrix.shape[1], vector_matrix.shape[1])
    query_matrix, vector_matrix = query_matrix[:, :dim], vector_matrix[:, :dim]
    query_floats = query_matrix.astype(np.float64)
    vector_floats = vector_matrix.astype(np.float64)
    # Doubles represent integers exactly below 2**53 and are much faster to multiply.
    is_exact = (
        dim * np.abs(query_floats).max(initial=0) * np.abs(vector_floats).max(initial=0)
        < 2**53
    )

    query_ids = as_numpy(queries["vec_id"])
    vector_ids = as_numpy(vectors["vec_id"])
    batch_size = max(1, _SCORE_BATCH_SIZE // max(1, len(vector_matrix)))
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(query_matrix), batch_size)
    ):
        is_self_match = query_ids[batch, None] == vector_ids
        float_scores = query_floats[batch] @ vector_floats.T
        if (
            not is_exact
            and (np.abs(float_scores[~is_self_match]) >= _SCORE_LIMIT).any()
        ):
            raise OverflowError("Inner products reach 2**61; scale the vectors down.")
        scores = (
            float_scores.astype(np.int64)
            if is_exact
            else query_matrix[batch] @ vector_matrix.T
        )
        scores[is_self_match] = -2 * _SCORE_LIMIT
        yield batch, scores


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    values, offsets = flatten_lists(column)
    matrix = np.zeros((len(column), np.diff(offsets).max(initial=0)), np.int64)
    matrix[parent_indices(offsets), concat_ranges(0, np.diff(offsets))] = (
        values.to_numpy()
    )
    return matrix
