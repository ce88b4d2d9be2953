"""Nearest neighbours by inner product with a vantage-point tree per shard."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 4_096
LEAF_VECTORS = 256
ROUNDING = 1e-9
TIE = 1e-12


@dataclass
class Ball:
    """A vantage point and the range of distances from it in each half; a leaf has points only."""

    points: np.ndarray | None = None
    vantage: np.ndarray | None = None
    halves: tuple[tuple[float, float, Ball], ...] = ()


def build_tree(vectors: np.ndarray, members: np.ndarray, random: np.random.Generator) -> Ball:
    """Halve ``members`` by their distance from a random one of them until leaves are small."""
    if len(members) <= LEAF_VECTORS:
        return Ball(points=members)
    vantage = vectors[random.choice(members)]
    distances = np.sqrt(((vectors[members] - vantage) ** 2).sum(axis=1))
    order = np.argsort(distances, kind="stable")
    halves = []
    for part in np.array_split(order, 2):
        halves.append((distances[part[0]], distances[part[-1]], build_tree(vectors, members[part], random)))
    return Ball(vantage=vantage, halves=tuple(halves))


class ShardSearch:
    """Find each query's ``keep`` best distinct vectors of one shard, equal scores by the smaller of ``ids``.

    Largest inner product becomes least distance: each vector gets one more
    coordinate that brings all to the same length, and queries a zero there.
    A half is skipped if the triangle inequality, times ``factor``, rules it out.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, keep: int, factor: float):
        squares = (vectors**2).sum(axis=1)
        self.reach = squares.max()
        self.vectors = np.column_stack([vectors, np.sqrt(self.reach - squares)])
        self.queries = np.column_stack([queries, np.zeros(len(queries))])
        self.lengths = (queries**2).sum(axis=1)
        self.ids = ids
        self.factor = factor
        self.scores = np.full((len(queries), keep), -np.inf)
        self.places = np.full((len(queries), keep), -1)

    def run(self) -> np.ndarray:
        tree = build_tree(self.vectors, np.arange(len(self.vectors)), np.random.default_rng(0))
        self._descend(tree, np.arange(len(self.queries)))
        return self.places

    def _radius(self, active: np.ndarray) -> np.ndarray:
        """Distance of each query's worst neighbour so far."""
        return np.sqrt(np.maximum(self.lengths[active] + self.reach - 2 * self.scores[active].min(axis=1), 0))

    def _descend(self, ball: Ball, active: np.ndarray) -> None:
        """Visit the nearer half first, then the other where it can still matter."""
        if ball.points is not None:
            self._compare(ball.points, active)
            return
        away = np.sqrt(((self.queries[active] - ball.vantage) ** 2).sum(axis=1))
        gaps = np.stack([np.maximum(np.maximum(low - away, away - high), 0) for low, high, _ in ball.halves])
        nearer = np.where(gaps[0] == gaps[1], away > ball.halves[0][1], gaps[1] < gaps[0]).astype(int)
        for turn in (0, 1):
            for half, (_, _, below) in enumerate(ball.halves):
                mine = np.flatnonzero((nearer == half) == (turn == 0))
                mine = mine[gaps[half][mine] * self.factor <= self._radius(active[mine]) + ROUNDING]
                if len(mine):
                    self._descend(below, active[mine])

    def _compare(self, points: np.ndarray, active: np.ndarray) -> None:
        keep = self.scores.shape[1]
        scores = np.concatenate([self.scores[active], self.queries[active] @ self.vectors[points].T], axis=1)
        places = np.concatenate([self.places[active], np.broadcast_to(points, (len(active), len(points)))], axis=1)
        best = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
        edge = np.take_along_axis(scores, best, axis=1).min(axis=1)
        near = TIE * np.sqrt(self.lengths[active] * self.reach)
        reaching = (scores >= (edge - near)[:, None]).sum(axis=1)
        for row in np.flatnonzero((reaching > keep) & np.isfinite(edge)):
            above = np.flatnonzero(scores[row] > edge[row] + near[row])
            tied = np.flatnonzero(np.abs(scores[row] - edge[row]) <= near[row])
            exact = (self.vectors[places[row, tied], :-1] * self.queries[active[row], :-1]).sum(axis=1)
            order = np.lexsort((self.ids[places[row, tied]], -exact))
            best[row] = np.concatenate([above, tied[order[: keep - len(above)]]])
        self.scores[active] = np.take_along_axis(scores, best, axis=1)
        self.places[active] = np.take_along_axis(places, best, axis=1)


def _matrix(table: pa.Table) -> np.ndarray:
    values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(float).reshape(table.num_rows, -1) + 0.0


def _search(k: int, factor: float):
    """The function that searches one shard for one block of queries."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        if not candidates.num_rows or not queries.num_rows:
            return schema.empty_table()
        ids, asked = candidates.column("vec_id").to_numpy(), _matrix(queries)
        vectors, group = np.unique(_matrix(candidates), axis=0, return_inverse=True)
        # equal vectors are compared once; their ids follow in order
        order = np.lexsort((ids, group.ravel()))
        starts = np.searchsorted(group.ravel()[order], np.arange(len(vectors) + 1))
        places = ShardSearch(vectors, ids[order[starts[:-1]]], asked, k + 2, factor).run()
        found: list[tuple[int, int, float]] = []
        for query_id, query, near in zip(queries.column("vec_id").to_pylist(), asked, places, strict=True):
            near = near[near >= 0]
            scores = (vectors[near] * query).sum(axis=1)
            rows = []
            for place, score in zip(near, scores.tolist(), strict=True):
                same = ids[order[starts[place] : starts[place + 1]]]
                rows += [(-score, vec_id) for vec_id in same[same != query_id][:k].tolist()]
            found += [(query_id, vec_id, -score) for score, vec_id in sorted(rows)[:k]]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema) if found else schema.empty_table()

    return search


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows (vec_id, vector) whose vector is not null, empty, zero or with a null or non-finite part."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(embeddings["vec_id"].cast("long").alias("vec_id"), embeddings["embedding"].alias("vector"))
    return rows.where("vec_id IS NOT NULL AND vector IS NOT NULL").where(finite & F.exists("vector", lambda x: x != 0))


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0) -> DataFrame:
    """The ``k`` rows of ``embeddings`` with the largest inner product for each row of ``queries``.

    Rows are spread over shards of about 16,000 vectors, each with a vantage-point
    tree, and every block of queries visits every shard. ``factor`` 1 gives exact
    results; a larger one skips more of each tree. Returns query_id, rank (from 1),
    vec_id and score in double precision, ties to the smaller vec_id.

    A query's own id is no candidate. Unusable vectors take no part, vectors of
    another length than the query's are no candidates, repeated candidate rows each
    count, a repeated query is asked once, and an empty table gives no rows.
    """
    if factor < 1:
        raise ValueError("factor must be at least 1")
    candidates = usable_vectors(embeddings)
    asked = usable_vectors(queries).dropDuplicates(["vec_id"])
    shards = max(1, -(-candidates.count() // SHARD_VECTORS))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    spread = F.xxhash64("vec_id", "vector")
    left = candidates.select(
        "vec_id",
        "vector",
        F.size("vector").alias("size"),
        F.pmod(spread, F.lit(shards)).cast("int").alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    right = asked.select(
        "vec_id",
        "vector",
        F.size("vector").alias("size"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.pmod(spread, F.lit(blocks)).cast("int").alias("block"),
    )
    keys = ("size", "shard", "block")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _search(k, factor), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
