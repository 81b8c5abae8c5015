"""Exact top-k maximum inner product search, with pruning to avoid scoring every pair.

Candidates are bucketed into cells of similar direction and norm, each with an upper bound on its
scores. A query first gets a score threshold (`floor`) from the seed candidates of every axis, then
searches only the cells whose bound meets it (based on Teflioudi, Gemulla and Mykytiuk, 2015).

Cells are packed into task-sized tiles by descending norm, and a large cell spans several tiles.
A query is replicated once per tile it searches, and a tile once per task-sized shard of queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flintmill.functions.numbers import floor_divide
from flintmill.operators.joins import Lookup, cogroup
from flintmill.operators.matrices import as_matrix
from flintmill.operators.ranking import top_k_per_group
from flintmill.session import ROWS_PER_BLOCK
from flintmill.workspace import materialize

# These bound per-task memory. They affect how much is pruned, never the result.
_MAX_DIRECTIONS = 512
_LENGTH_BANDS = 32
_BAND_RATIO = 1.07
_QUERY_BATCH_SIZE = 512
_ROUNDING_TOLERANCE = 1e-6


def _norms_and_directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2 norm and unit direction of each vector."""
    norms = np.linalg.norm(vectors, axis=1)
    return norms, vectors / np.where(norms > 0, norms, 1)[:, None]


def _angles(directions: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ axes.T, -1, 1))


@dataclass(frozen=True)
class _Cells:
    """Per-cell statistics, sorted by id: id, axis, max angle, min and max norm, member count."""

    number: np.ndarray
    axis: np.ndarray
    spread: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray
    n_members: np.ndarray

    @property
    def start(self) -> np.ndarray:
        """Start offset of each cell: the number of candidates in all preceding cells."""
        return self.n_members.cumsum() - self.n_members

    def best_possible(
        self, norms: np.ndarray, directions: np.ndarray, cells: slice = slice(None)
    ) -> np.ndarray:
        """Return an upper bound on the score for each query and cell."""
        min_angle = np.maximum(
            _angles(directions, self.axis[cells]) - self.spread[cells], 0
        )
        cosine = np.cos(min_angle) + _ROUNDING_TOLERANCE
        max_projection = np.maximum(
            cosine * self.longest[cells], cosine * self.shortest[cells]
        )
        return norms[:, None] * max_projection


def _assign_cells(candidates: DataFrame, size: int) -> tuple[DataFrame, _Cells]:
    """Assign each candidate to a `cell` based on its norm band and nearest sampled `axis`."""
    norm = F.sqrt(sum(F.col("features")[i] ** 2 for i in range(size)))
    n_candidates, max_norm = candidates.agg(F.count("*"), F.max(norm)).first()
    n_axes = min(math.ceil(math.sqrt(n_candidates) / 2), _MAX_DIRECTIONS)
    sampled = candidates.orderBy(F.xxhash64("id")).limit(n_axes)
    _, axes = _norms_and_directions(
        np.array([row["features"] for row in sampled.collect()])
    )

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norms, directions = _norms_and_directions(
                as_matrix(batch["features"], size)
            )
            angles = _angles(directions, axes)
            band = np.digitize(
                norms, max_norm / _BAND_RATIO ** np.arange(1, _LENGTH_BANDS)
            )
            axis = angles.argmin(axis=1)
            new_columns = [band * n_axes + axis, axis, angles.min(axis=1), norms]
            names = [*batch.column_names, "cell", "axis", "angle", "length"]
            yield pa.record_batch([*batch.columns, *new_columns], names)

    schema = "id long, features array<float>, cell long, axis long, angle double, length double"
    bucketed = materialize(candidates.mapInArrow(assign, schema))
    aggs = F.max("angle"), F.min("length"), F.max("length"), F.count("*")
    cell_ids, *stats = map(
        np.array, zip(*sorted(bucketed.groupBy("cell").agg(*aggs).collect()))
    )
    return bucketed, _Cells(cell_ids, axes[cell_ids % n_axes], *stats)


def _select_seed_candidates(bucketed: DataFrame, k: int) -> np.ndarray:
    """Return the top `k` candidates by projection onto each axis, for a tight score threshold."""
    projection = F.col("length") * F.cos("angle")
    seeds = top_k_per_group(bucketed, ["axis"], [projection.desc(), "id"], k)
    return np.array([row["features"] for row in seeds.select("features").collect()])


def _route_queries(
    queries: DataFrame, cells: _Cells, seeds: np.ndarray, k: int
) -> DataFrame:
    """Add each query's threshold (`floor`), `tiles` to search and unpruned count (`n_pairs`)."""
    kth = -min(k, len(seeds))
    tile_size = ROWS_PER_BLOCK.get(queries.sparkSession)
    first_tile = cells.start // tile_size
    last_tile = (cells.n_members.cumsum() - 1) // tile_size

    def get_tiles(cell_mask: np.ndarray) -> np.ndarray:
        first = first_tile[cell_mask]
        last = last_tile[cell_mask]
        spanned = map(np.arange, first[first < last], last[first < last])
        return np.unique(np.concatenate([last, *spanned]))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                chunk = batch.slice(start, _QUERY_BATCH_SIZE)
                vectors = as_matrix(chunk["features"], seeds.shape[1])
                threshold = np.partition(vectors @ seeds.T, kth)[:, kth]
                threshold -= _ROUNDING_TOLERANCE * (1 + np.abs(threshold))
                mask = (
                    cells.best_possible(*_norms_and_directions(vectors))
                    >= threshold[:, None]
                )
                new_columns = [
                    threshold,
                    list(map(get_tiles, mask)),
                    mask @ cells.n_members,
                ]
                names = [*chunk.column_names, "floor", "tiles", "n_pairs"]
                yield pa.record_batch([*chunk.columns, *new_columns], names)

    schema = (
        "id long, features array<float>, floor double, tiles array<long>, n_pairs long"
    )
    return materialize(queries.mapInArrow(route, schema))


def _top_k_in_tile(
    queries: pa.Table, candidates: pa.Table, cells: _Cells, k: int
) -> pa.Table:
    """Find each query's top `k` cell by cell, raising its threshold to prune later cells."""
    size = cells.axis.shape[1]
    candidates = candidates.sort_by("cell")
    left = as_matrix(queries["features"], size)
    right = as_matrix(candidates["features"], size)
    (norms, directions), threshold = (
        _norms_and_directions(left),
        queries["floor"].to_numpy().copy(),
    )
    top_k = np.zeros((len(left), k), np.int64)
    scores = np.full((len(left), k), -np.inf)

    cell_ids, starts = np.unique(candidates["cell"], return_index=True)
    members_by_cell = np.split(np.arange(len(right)), starts[1:])
    for cell, members in zip(np.searchsorted(cells.number, cell_ids), members_by_cell):
        upper_bound = cells.best_possible(norms, directions, slice(cell, cell + 1))[
            :, 0
        ]
        active_queries = np.flatnonzero(upper_bound >= threshold)
        for start in range(0, len(active_queries), _QUERY_BATCH_SIZE):
            chunk = active_queries[start : start + _QUERY_BATCH_SIZE]
            merged = np.hstack(
                [top_k[chunk], np.broadcast_to(members, (len(chunk), len(members)))]
            )
            merged_scores = np.hstack([scores[chunk], left[chunk] @ right[members].T])
            top_positions = np.argpartition(merged_scores, -k)[:, -k:]
            top_k[chunk] = np.take_along_axis(merged, top_positions, axis=1)
            scores[chunk] = np.take_along_axis(merged_scores, top_positions, axis=1)
            threshold[chunk] = np.maximum(threshold[chunk], scores[chunk].min(axis=1))

    query, slot = np.nonzero(scores >= threshold[:, None])
    candidate = top_k[query, slot]
    # Unlike a matrix product, this gives a pair the same score whichever side is the query.
    score = (left[query] * right[candidate]).sum(axis=1)
    return pa.table(
        {
            "id": queries["id"].take(query),
            "match": candidates["id"].take(candidate),
            "score": score,
        }
    )


class TopKSearch:
    """A top-k search plan: query routes, plus the replicated queries and candidates to cogroup.

    Both DataFrames must be non-empty, with a long `id` and a `features` array of `size` floats.
    """

    def __init__(self, queries: DataFrame, candidates: DataFrame, size: int, k: int):
        spark = queries.sparkSession
        block = ROWS_PER_BLOCK.get(queries.sparkSession)
        bucketed, cells = _assign_cells(candidates, size)
        self._cells, self._k = cells, k
        self.routes = _route_queries(
            queries, cells, _select_seed_candidates(bucketed, k), k
        )

        probes = self.routes.select(
            "id", "features", "floor", F.explode("tiles").alias("tile")
        )
        fanout = Lookup(
            probes.groupBy("tile").agg(F.ceil(F.count("*") / block).alias("n_shards"))
        )
        shard = F.pmod(F.xxhash64("id"), "n_shards")
        self.visitors = fanout.join(probes, ["tile"], "inner").withColumn(
            "shard", shard
        )

        layout = pa.table(
            {"cell": cells.number, "start": cells.start, "n": cells.n_members}
        )
        tile = floor_divide(
            F.col("start") + F.pmod(F.xxhash64("id"), "n"), block
        ).alias("tile")
        with_offsets = bucketed.join(F.broadcast(spark.createDataFrame(layout)), "cell")
        tiled = with_offsets.select("id", "features", "cell", tile)
        all_shards = F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
        self.visited = fanout.join(tiled, ["tile"], "inner").withColumn(
            "shard", all_shards
        )

    def best(self) -> DataFrame:
        """Return the top-k candidates by dot product per query `id`: `match`, `score`, `place`."""
        cells, k = self._cells, self._k
        scored = cogroup(self.visitors, self.visited, ["tile", "shard"]).applyInArrow(
            lambda queries, tile: _top_k_in_tile(queries, tile, cells, k),
            "id long, match long, score double",
        )
        return top_k_per_group(scored, ["id"], [F.desc("score"), "match"], k)


def top_k_matches(
    queries: DataFrame, candidates: DataFrame, size: int, k: int
) -> DataFrame:
    """Return the top `k` candidates for each query; see `TopKSearch`."""
    return TopKSearch(queries, candidates, size, k).best()
