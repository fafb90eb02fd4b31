"""Nearest neighbours by random projection to few dimensions and a kd-tree over these.

A Gaussian projection keeps distances in distribution: the squared projected distance over the
squared true one is chi-square with as many degrees of freedom as there are dimensions. So
vectors are verified in order of projected distance, until the chi-square test says that one
nearer than the k-th found is unlikely to be still ahead.

The leaves of the tree are cells of the projected space. Each query first searches its own
cell, which bounds the distance of its k-th neighbour, and then only the cells that the test
leaves open.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import stored

FOUND = "query_id long, vec_id long, score double"
# Cells that a query may search in each round, by their distance; all others follow in the last.
CELLS_PER_ROUND = (1, 16)
SAMPLE_PER_CELL = 64


def chi_square_cdf(x: float, dimensions: int) -> float:
    """Probability that a chi-square variable of an even number of degrees is at most ``x``."""
    half, term, total = x / 2, 1.0, 1.0
    if half > 700:
        return 1.0
    for i in range(1, dimensions // 2):
        term *= half / i
        total += term
    return 1 - math.exp(-half) * total


def chi_square_quantile(share: float, dimensions: int) -> float:
    """The value that a chi-square variable stays below with probability ``share``."""
    low, high = 0.0, 1400.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_cdf(middle, dimensions) < share else (low, middle)
    return high


class ProjectedTree:
    """A kd-tree of ``2 ** depth`` cells that hold about equally many of ``points``.

    Nodes are numbered from the root, the children of i being 2i + 1 and 2i + 2.
    """

    def __init__(self, points: np.ndarray, depth: int):
        inner = 2 ** depth - 1
        self.depth, self.axis, self.cut = depth, np.zeros(inner, dtype=np.int64), np.zeros(inner)
        held = [points]
        low, high = [np.full(points.shape[1], -np.inf)], [np.full(points.shape[1], np.inf)]
        for node in range(inner):
            rows = held[node]
            if len(rows):
                self.axis[node] = np.argmax(np.ptp(rows, axis=0))
                self.cut[node] = np.median(rows[:, self.axis[node]])
            axis, cut = self.axis[node], self.cut[node]
            right = rows[:, axis] >= cut
            held += [rows[~right], rows[right]]
            below, above = high[node].copy(), low[node].copy()
            below[axis], above[axis] = cut, cut
            low += [low[node], above]
            high += [below, high[node]]
        self.low, self.high = np.array(low[inner:]), np.array(high[inner:])

    def cells(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node = np.zeros(len(points), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] >= self.cut[node])
        return node - (2 ** self.depth - 1)

    def open_cells(self, point: np.ndarray, first: int, last: int, within: float) -> np.ndarray:
        """Of the cells by their distance from ``point``, those at ``first:last`` not farther than ``within`` (squared)."""
        outside = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        away = (outside * outside).sum(1)
        order = np.argsort(away, kind="stable")[first:last]
        return order[away[order] <= within]


def search(ids: np.ndarray, vectors: np.ndarray, points: np.ndarray, query_id: int, query: np.ndarray,
           projected: np.ndarray, k: int, bound: float, stop: float) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids and distances of up to ``k`` nearest within ``bound``, and how many vectors were verified.

    The next vector is verified while its squared projected distance is at most ``stop`` times
    the squared distance of the k-th found. Equal distances go to the smaller id.
    """
    rounding = 1e-9 * (1 + projected @ projected)
    away = ((points - projected) ** 2).sum(1)
    ahead = np.flatnonzero((away <= stop * bound ** 2 + rounding) & (ids != query_id))
    ahead = ahead[np.argsort(away[ahead], kind="stable")]
    best_ids, best, done, step = np.empty(0, dtype=np.int64), np.empty(0), 0, 4 * k
    while done < len(ahead) and away[ahead[done]] <= stop * bound ** 2 + rounding:
        rows = ahead[done:done + step]
        done += len(rows)
        all_ids = np.concatenate([best_ids, ids[rows]])
        scores = np.concatenate([best, np.sqrt(((vectors[rows] - query) ** 2).sum(1))])
        nearest = np.lexsort((all_ids, scores))[:k]
        best_ids, best = all_ids[nearest], scores[nearest]
        if len(best) == k:
            bound = min(bound, best[-1])
    return best_ids, best, done


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 10, dimensions: int = 12, certainty: float = 0.9,
                       seed: int = 7, cell_rows: int = 1000, max_cells: int = 4096, part_rows: int = 20_000) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the nearest ``vectors`` of each row of ``queries``.

    Both tables are ``(vec_id, embedding)``; rows with the query's own id are no candidates.
    ``score`` is the Euclidean distance in double precision, rank 1 is the nearest and ties go to
    the smaller id. Rows with a null id or an unusable vector, or of another length than most
    vectors have, take no part. Repeated rows count once; of a query id with several vectors,
    one is searched. Fewer than ``k`` candidates are all returned. ``dimensions`` is even.

    Each neighbour is found with a probability of at least ``certainty``. The tree is fitted on
    about 64 vectors per cell, at most 64 * ``max_cells``; every vector is indexed. Cells of more than
    about ``part_rows`` vectors are searched in parts, and a task holds one part at a time. Of
    equal vectors only the ``k + 1`` with the smallest ids are searched, since no other can be returned.
    """
    fit = F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    lengths = vectors.where(fit).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length, rows = (lengths["n"], lengths["count"]) if lengths else (1, 0)

    def usable_rows(table: DataFrame) -> DataFrame:
        return table.where(fit & (F.size("embedding") == length)).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))

    projection = np.random.default_rng(seed).standard_normal((length, dimensions))
    depth = max(0, math.ceil(math.log2(min(max(rows, 1) / cell_rows, max_cells))))
    parts = rows // (part_rows * 2 ** depth) + 1
    every = max(1, rows // (SAMPLE_PER_CELL * 2 ** depth))
    sample = usable_rows(vectors).where(F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0).select("embedding").toArrow()
    tree = ProjectedTree(np.unique(_matrix(sample["embedding"], length) @ projection, axis=0), depth)
    stop = chi_square_quantile(certainty, dimensions)

    @F.arrow_udf("int")
    def cell(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.cells(_matrix(vectors, length) @ projection), "int32")

    equal = Window.partitionBy("embedding").orderBy("vec_id")
    held = (usable_rows(vectors).dropDuplicates(["embedding", "vec_id"]).withColumn("place", F.row_number().over(equal))
            .where(F.col("place") <= k + 1).select("vec_id", "embedding"))
    held = stored(held.withColumn("cell", cell("embedding")), "vector_cells").withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    asked = stored(usable_rows(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
                   .withColumnRenamed("vec_id", "query_id"), "queries")

    def cells_of_round(first: int, last: int):
        @F.arrow_udf("array<int>")
        def open_cells(vectors: pa.Array, bounds: pa.Array) -> pa.Array:
            points = _matrix(vectors, length) @ projection
            return pa.array([tree.open_cells(point, first, last, stop * bound ** 2 + 1e-9 * (1 + point @ point))
                             for point, bound in zip(points, bounds.to_numpy(zero_copy_only=False))], pa.list_(pa.int32()))
        return open_cells

    def search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by cell and part, the vectors of each before its queries."""
        here, waiting, index = None, [], None
        for batch in batches:
            places = np.stack([batch[name].to_numpy() for name in ("cell", "part")], axis=1)
            is_query = batch["query_id"].is_valid().to_numpy(zero_copy_only=False)
            change = (np.diff(places, axis=0) != 0).any(1) | (np.diff(is_query.astype(np.int8)) != 0)
            edges = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows] if batch.num_rows else []
            for start, end in zip(edges, edges[1:]):
                run, place = batch.slice(start, end - start), tuple(places[start])
                if place != here:
                    here, waiting, index = place, [], None
                matrix = _matrix(run["embedding"], length)
                if not is_query[start]:
                    waiting.append((run["vec_id"].to_numpy(), matrix))
                    continue
                if index is None and waiting:
                    ids, rows = (np.concatenate(column) for column in zip(*waiting))
                    index, waiting = (ids, rows, rows @ projection), []
                if index is None:
                    continue
                found = [], [], []
                for query_id, query, bound in zip(run["query_id"].to_numpy(), matrix, run["bound"].to_numpy()):
                    near, scores, _ = search(*index, query_id, query, query @ projection, k, bound, stop)
                    for column, values in zip(found, (np.full(len(near), query_id), near, scores)):
                        column.append(values)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in found],
                                                 names=["query_id", "vec_id", "score"])

    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    found = asked.sparkSession.createDataFrame([], FOUND)
    rounds = [0, *(n for n in CELLS_PER_ROUND if n < 2 ** depth), 2 ** depth]
    for first, last in zip(rounds, rounds[1:]):
        bounds = found.groupBy("query_id").agg(F.count("*").alias("n"), F.max("score").alias("farthest"))
        bound = F.when(F.col("n") == k, F.col("farthest")).otherwise(float("inf"))
        sent = (asked.join(bounds, "query_id", "left").select("query_id", "embedding", bound.alias("bound"))
                .withColumn("cell", F.explode(cells_of_round(first, last)("embedding", "bound")))
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
        met = (held.unionByName(sent, allowMissingColumns=True).repartition("cell", "part")
               .sortWithinPartitions("cell", "part", F.asc_nulls_first("query_id")))
        more = found.unionByName(met.mapInArrow(search_cells, FOUND))
        found = stored(more.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k), "neighbours")
        found, ranked = found.drop("rank"), found
    return ranked.select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), length)
