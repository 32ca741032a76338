"""Exact top-k inner product search using distributed histogram selection.

The full set of scores is never sorted or shuffled. Each pass scores all rows against a block of
queries and builds one histogram per query. The merged histograms identify the bin containing the
k-th score, and the next pass subdivides only that bin. If many rows tie for the k-th score, later
passes bin by id. A final pass selects the rows at or above each cutoff, at most 2k per query.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.arrays import list_bounds, sequence_ids, ranges
from txrisk.llm.corpus import deduplicate_by_key, working_tables
from txrisk.sources.workspace import materialize

# Number of scores a task holds in memory at once.
CHUNK_SCORES = 1 << 19

_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def quantise_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and `vector`, with each element x of `embedding` quantised to `floor(scale * x)`.

    Rows with a null id, a null embedding, or a null or non-finite element are dropped. Duplicate
    ids are resolved by keeping the smallest vector.
    """
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vector = F.transform(values, lambda x: F.floor(x * scale)).alias("vector")
    valid_vectors = embeddings.filter(is_finite).select(
        F.col("vec_id").cast("long"), vector
    )
    return deduplicate_by_key(valid_vectors, "vec_id", "vector")


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    block_rows: int = 4096,
    n_bins: int = 512,
) -> DataFrame:
    """Find the top `k` rows of `vectors` by inner product for each query.

    Both inputs must be in the format returned by `quantise_embeddings`. A query never matches the
    row with its own id. Ties are broken by the smaller id, and if there are fewer than `k` rows, all
    are returned. Shorter vectors are zero-padded, and scores are clamped to the int64 range. Queries
    are sent to tasks in blocks of about `block_rows`. An empty input produces an empty result.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`.
    """
    if k < 1 or n_bins < 2:
        raise ValueError("k must be at least 1, and a histogram needs two bins")
    with working_tables(vectors.sparkSession) as persist_result:
        vectors = materialize(vectors.select("vec_id", "vector"))
        queries = materialize(queries.select("vec_id", "vector"))
        extent = _Extent.of(vectors)
        n_blocks = 1 + queries.count() // block_rows
        block_col = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))

        def search_block(block_id: int) -> DataFrame:
            cutoffs = _Cuts.around_all(
                queries.filter(block_col == block_id).toArrow(), extent, k
            )
            while (
                pending := np.flatnonzero(cutoffs.n_inside > cutoffs.n_wanted + k)
            ).size:
                for row in _find_cutoff_bins(
                    vectors, cutoffs.take(pending), n_bins
                ).collect():
                    cutoffs.narrow(
                        pending[row.query], n_bins, row.bin, row.n_before, row.n_rows
                    )
            return materialize(_select_candidates(vectors, cutoffs))

        candidates = reduce(DataFrame.union, map(search_block, range(n_blocks)))
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
        return persist_result(
            ranked.filter(F.col("rank") <= k).select(
                "query_id", "rank", "vec_id", "score"
            )
        )


@dataclass(frozen=True)
class _Extent:
    n_rows: int
    first_id: int
    last_id: int
    largest_value: int

    @classmethod
    def of(cls, vectors: DataFrame) -> "_Extent":
        value_aggs = [F.min(F.array_min("vector")), F.max(F.array_max("vector"))]
        stats = vectors.agg(
            F.count("*"), F.min("vec_id"), F.max("vec_id"), *value_aggs
        ).first()
        n_rows, first_id, last_id, min_value, max_value = (
            value or 0 for value in stats
        )
        return cls(n_rows, first_id, last_id, max(-min_value, max_value))


@dataclass(frozen=True)
class _Cuts:
    """The score and id ranges known to contain each query's k-th row.

    The ranges contain at most `n_inside` rows, of which the top `n_wanted` complete the result.
    """

    query_ids: np.ndarray
    queries: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first_id: np.ndarray
    last_id: np.ndarray
    n_wanted: np.ndarray
    n_inside: np.ndarray

    @classmethod
    def around_all(cls, queries: pa.Table, extent: _Extent, k: int) -> "_Cuts":
        matrix = _to_matrix(queries["vector"].combine_chunks())
        score_limits = np.abs(matrix.astype(object)).sum(axis=1) * extent.largest_value
        initial_values = (extent.first_id, extent.last_id, k, extent.n_rows)
        return cls(
            queries["vec_id"].to_numpy(),
            matrix,
            _clamp_to_int64(-score_limits),
            _clamp_to_int64(score_limits),
            *(np.full(len(matrix), value, np.int64) for value in initial_values),
        )

    def take(self, indices: np.ndarray) -> "_Cuts":
        return replace(
            self, **{name: values[indices] for name, values in vars(self).items()}
        )

    def bins(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray, n_bins: int
    ) -> np.ndarray:
        """Return each row's bin (0 is best), by score or by id once the cutoff score is known.

        Differences are reinterpreted as unsigned, so they are correct over the full int64 range.
        """
        by_score = self.low < self.high
        spans = np.where(by_score, self.high - self.low, self.last_id - self.first_id)
        offsets = np.where(
            by_score[query_idx],
            self.high[query_idx] - scores,
            ids - self.first_id[query_idx],
        )
        return (
            offsets.view(np.uint64) // (spans.view(np.uint64) // n_bins + 1)[query_idx]
        ).view(np.int64)

    def narrow(
        self, query_idx: int, n_bins: int, cutoff_bin: int, n_before: int, n_rows: int
    ) -> None:
        low = int(self.low[query_idx])
        high = int(self.high[query_idx])
        if low < high:
            bin_width = (high - low) // n_bins + 1
            self.high[query_idx] = high - cutoff_bin * bin_width
            self.low[query_idx] = max(low, high - (cutoff_bin + 1) * bin_width + 1)
        else:
            first_id = int(self.first_id[query_idx])
            last_id = int(self.last_id[query_idx])
            bin_width = (last_id - first_id) // n_bins + 1
            self.first_id[query_idx] = first_id + cutoff_bin * bin_width
            self.last_id[query_idx] = min(
                last_id, first_id + (cutoff_bin + 1) * bin_width - 1
            )
        self.n_wanted[query_idx] -= n_before
        self.n_inside[query_idx] = n_rows

    def contenders(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Score all rows and yield the query indices, scores and ids of those at or above the cutoff."""
        chunk_rows = max(1, CHUNK_SCORES // max(len(self.queries), 1))
        for batch in batches:
            for offset in range(0, len(batch), chunk_rows):
                chunk = batch.slice(offset, chunk_rows)
                scores = _inner_products(self.queries, _to_matrix(chunk["vector"]))
                query_idx, row_idx = np.nonzero(scores >= self.low[:, None])
                scores = scores[query_idx, row_idx]
                ids = chunk["vec_id"].to_numpy()[row_idx]
                is_candidate = (scores > self.high[query_idx]) | (
                    ids <= self.last_id[query_idx]
                )
                is_candidate &= ids != self.query_ids[query_idx]
                yield query_idx[is_candidate], scores[is_candidate], ids[is_candidate]


def _find_cutoff_bins(vectors: DataFrame, cutoffs: _Cuts, n_bins: int) -> DataFrame:
    """Return the `bin` containing the k-th row of each `query`, with the row counts in and before it."""

    def build_histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(cutoffs.queries), n_bins), np.int64)
        for query_idx, scores, ids in cutoffs.contenders(batches):
            in_range = (scores <= cutoffs.high[query_idx]) & (
                ids >= cutoffs.first_id[query_idx]
            )
            query_idx = query_idx[in_range]
            bins = cutoffs.bins(query_idx, scores[in_range], ids[in_range], n_bins)
            np.add.at(counts.reshape(-1), query_idx * n_bins + bins, 1)
        # Once this task's cumulative count reaches `n_wanted`, later bins cannot contain the cutoff.
        should_emit = (counts > 0) & (
            counts.cumsum(axis=1) - counts < cutoffs.n_wanted[:, None]
        )
        query_idx, bins = np.nonzero(should_emit)
        columns = [query_idx, cutoffs.n_wanted[query_idx], bins, counts[should_emit]]
        yield pa.record_batch(columns, ["query", "n_wanted", "bin", "n_rows"])

    cumulative_count = F.sum("n_rows").over(Window.partitionBy("query").orderBy("bin"))
    return (
        vectors.mapInArrow(
            build_histograms, "query long, n_wanted long, bin long, n_rows long"
        )
        .groupBy("query", "n_wanted", "bin")
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumn("n_before", cumulative_count - F.col("n_rows"))
        .filter("n_before < n_wanted AND n_wanted <= n_before + n_rows")
    )


def _select_candidates(vectors: DataFrame, cutoffs: _Cuts) -> DataFrame:
    def emit_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_idx, scores, ids in cutoffs.contenders(batches):
            columns = {
                "query_id": cutoffs.query_ids[query_idx],
                "vec_id": ids,
                "score": scores,
            }
            yield pa.record_batch(columns)

    return vectors.mapInArrow(emit_candidates, "query_id long, vec_id long, score long")


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    bounds = list_bounds(vectors)
    lengths = np.diff(bounds)
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[sequence_ids(bounds), ranges(0, lengths)] = vectors.flatten().to_numpy()
    return matrix


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner products in float64 when that is exact, otherwise in arbitrary-precision integers."""
    n_dims = min(queries.shape[1], vectors.shape[1])
    queries = queries[:, :n_dims]
    vectors = vectors[:, :n_dims]
    left = queries.astype(float)
    right = vectors.astype(float)
    if n_dims * np.abs(left).max(initial=0) * np.abs(right).max(initial=0) < 2.0**52:
        return (left @ right.T).astype(np.int64)
    return _clamp_to_int64(queries.astype(object) @ vectors.astype(object).T)


def _clamp_to_int64(values: np.ndarray) -> np.ndarray:
    return np.clip(values, _LOWEST, _HIGHEST).astype(np.int64)
