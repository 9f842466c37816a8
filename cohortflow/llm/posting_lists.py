"""Nearest neighbours by inner product over balanced posting lists.

Vectors get one more component that gives them all the same length, which turns the
largest inner product into the smallest distance. Centroids are fitted on a
bounded sample; every vector joins the list of its nearest centroid and, near a
boundary, of others almost as near. Centroids are found by a walk on the graph of their own
neighbours. A query reads all lists whose centroids are not much farther than its
nearest ones that hold enough vectors. Short lists stand together on shelves that are read
whole; long shelves are split over tasks, so one popular place doesn't weigh on one task. The best
matches in the sample are known from the start; shelves return only what is as good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.words import checkpointed

SAMPLE = 20_000
LIST_VECTORS = 400
SHELF_VECTORS = 2000
MAX_CENTROIDS = 4096
LINKS = 24
BACK = 4
BEAM = 48
REPLICA_RATIO = 1.02
SEARCH_RATIO = 1.22
SPLIT = 5000


def usable(column: str) -> Column:
    """Whether a vector is neither null nor zero and has finite components only."""
    x = F.col(column)
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return x.isNotNull() & fine & F.exists(x, lambda v: v != 0)


@dataclass
class Centroids:
    """Centroids and the graph of their nearest neighbours; ``around`` has links back too, so all can be reached."""

    points: np.ndarray
    links: np.ndarray
    around: np.ndarray
    longest: float

    def lift(self, x: np.ndarray, query: bool) -> np.ndarray:
        """The vectors with the component that makes lengths equal; queries are scaled and get 0."""
        square = (x * x).sum(axis=1)
        if query:
            return np.hstack([x * (self.longest / np.sqrt(square))[:, None], np.zeros((len(x), 1))])
        return np.hstack([x, np.sqrt(np.maximum(self.longest**2 - square, 0))[:, None]])

    def near(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The centroids that a walk along the graph finds nearest, and their distances, a row per vector."""
        rows, beam = np.arange(len(x))[:, None], min(BEAM, len(self.points))
        starts = np.linspace(0, len(self.points) - 1, beam).astype(np.int64)
        seen = np.zeros((len(x), len(self.points)), bool)
        opened = np.zeros_like(seen)
        found = np.tile(starts, (len(x), 1))
        seen[:, starts] = True
        norms = (self.points**2).sum(axis=1)
        away = norms[found] - 2 * (x @ self.points[starts].T)
        while True:
            waiting = np.where(opened[rows, found], np.inf, away)
            place = waiting.argmin(axis=1)
            active = np.flatnonzero(waiting[rows[:, 0], place] < np.inf)
            if not len(active):
                order = np.argsort(away, axis=1)
                distance = np.sqrt(np.maximum(away + (x * x).sum(axis=1)[:, None], 0))
                return np.take_along_axis(found, order, 1), np.take_along_axis(distance, order, 1)
            at = found[active, place[active]]
            opened[active, at] = True
            following = self.links[at]
            fresh = ~seen[active[:, None], following]
            seen[active[:, None], following] = True
            far = norms[following] - 2 * np.einsum("id,ijd->ij", x[active], self.points[following])
            both = np.hstack([found[active], following])
            length = np.hstack([away[active], np.where(fresh, far, np.inf)])
            best = np.argpartition(length, beam - 1, axis=1)[:, :beam]
            found[active] = np.take_along_axis(both, best, 1)
            away[active] = np.take_along_axis(length, best, 1)

    def spread(self, x: np.ndarray, found: np.ndarray, away: np.ndarray, ratio: float, held: np.ndarray,
               least: int) -> np.ndarray:
        """Distances to all centroids, infinite where far: from those found on to every linked one in reach."""
        rows, width = np.arange(len(x))[:, None], len(self.points)
        every = np.full((len(x), width), np.inf)
        every[rows, found] = away
        opened = np.zeros(every.shape, bool)
        while True:
            order = np.argsort(every, axis=1)
            limit = reach(order, np.take_along_axis(every, order, 1), ratio, held, least)
            row, at = np.nonzero((every <= limit[:, None]) & np.isfinite(every) & ~opened)
            if not len(row):
                return every
            opened[row, at] = True
            linked = np.zeros(every.shape, bool)
            linked[row[:, None], self.around[at]] = True
            row, at = np.nonzero(linked & np.isinf(every))
            for some in np.array_split(np.arange(len(row)), len(row) // 50_000 + 1):
                apart = x[row[some]] - self.points[at[some]]
                every[row[some], at[some]] = np.sqrt(np.einsum("ij,ij->i", apart, apart))

    def lists(self, x: np.ndarray, ratio: float, held: np.ndarray,
              least: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, the lists that each belongs to or reads, and whether that list is the row's nearest."""
        found, away = self.near(x)
        limit = reach(found, away, ratio, held, least)
        wide = (away[:, -1] <= limit) & (found.shape[1] < len(self.points))
        row, column = np.nonzero((away <= limit[:, None]) & ~wide[:, None])
        at = found[row, column]
        if wide.any():
            every = self.spread(x[wide], found[wide], away[wide], ratio, held, least)
            order = np.argsort(every, axis=1)
            every = np.take_along_axis(every, order, 1)
            limit = reach(order, every, ratio, held, least)
            more, place = np.nonzero((every <= limit[:, None]) & np.isfinite(every))
            row, at = np.append(row, np.flatnonzero(wide)[more]), np.append(at, order[more, place])
            column = np.append(column, place)
        return row, at, column == 0


def reach(found: np.ndarray, away: np.ndarray, ratio: float, held: np.ndarray, least: int) -> np.ndarray:
    """Per row ``ratio`` times the distance, in ascending ones, by which lists hold ``least`` vectors."""
    enough = np.cumsum(np.where(np.isfinite(away), held[found], 0), axis=1) >= least
    distance = away[np.arange(len(away)), enough.argmax(axis=1)]
    return np.where(enough.any(axis=1), ratio * distance + 1e-12, np.inf)


def fit_centroids(sample: np.ndarray, longest: float, count: int, rounds: int = 8) -> Centroids:
    """K-means on a sample; emptied centroids restart inside the fullest cell, which keeps cells balanced."""
    graph = Centroids(np.zeros((1, 1)), *[np.zeros((1, 1), np.int64)] * 2, longest)
    x = graph.lift(sample, False)
    rng = np.random.default_rng(5)
    points = x[rng.permutation(len(x))[:count]].copy()
    for _ in range(rounds):
        own = np.concatenate([((points**2).sum(axis=1) - 2 * part @ points.T).argmin(axis=1)
                              for part in np.array_split(x, len(x) // 2048 + 1)])
        sizes = np.bincount(own, minlength=len(points))
        sums = np.zeros_like(points)
        np.add.at(sums, own, x)
        points[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        full = np.flatnonzero(own == sizes.argmax())
        empty = np.flatnonzero(sizes == 0)
        points[empty] = x[rng.choice(full, len(empty))]
    points = np.unique(points, axis=0)
    away = (points**2).sum(axis=1) - 2 * points @ points.T
    np.fill_diagonal(away, np.inf)
    links = np.argsort(away, axis=1)[:, :max(1, min(LINKS, len(points) - 1))]
    every = np.arange(len(points))
    to = links[:, :BACK].T.ravel()
    order = np.argsort(to, kind="stable")
    place = np.arange(len(to)) - np.searchsorted(to[order], to[order])
    back = np.tile(every[:, None], place.max() + 1)
    back[to[order], place] = order % len(points)
    around = np.column_stack([links, back, (every + 1) % len(points)])
    return Centroids(points, links, around, longest)


def products(x: np.ndarray, y: np.ndarray, row: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Inner products of chosen pairs, added in one order, so that copies of a vector tie exactly."""
    return np.einsum("ij,ij->i", x[row], y[at])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
                    vector: str = "embedding", search_ratio: float = SEARCH_RATIO) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` vectors found with the largest inner product.

    A query never finds a row with its own id. Ties go to the smaller id. Null, zero and
    non-finite vectors take no part; a copied row counts once. Centroids: one per
    :data:`LIST_VECTORS` vectors, at most :data:`MAX_CENTROIDS`, fitted on :data:`SAMPLE` vectors.
    """
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    spark = vectors.sparkSession
    pick = [F.col(id_column).alias("vec_id"), F.col(vector).cast("array<double>").alias("v")]
    base = vectors.select(*pick).where(F.col("vec_id").isNotNull() & usable("v")).distinct()
    asked = queries.select(*pick).where(F.col("vec_id").isNotNull() & usable("v")).distinct()
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    facts = base.agg(F.count("*").alias("n"), F.max(length).alias("longest")).first()
    if not facts.n:
        return spark.createDataFrame([], schema)
    rows = base.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    sample = np.array([r.v for r in rows])
    names, once = np.unique([r.vec_id for r in rows], return_index=True)
    count = int(min(MAX_CENTROIDS, max(1, facts.n // LIST_VECTORS), len(sample)))
    together = int(max(1, SHELF_VECTORS * count // facts.n))
    shared = spark.sparkContext.broadcast(fit_centroids(sample, facts.longest, count))
    known = spark.sparkContext.broadcast((names, sample[once]))

    def sampled(own: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, points = known.value
        scores = x @ points.T
        scores[own[:, None] == ids] = -np.inf
        best = np.argpartition(-scores, min(k, len(ids)) - 1, axis=1)[:, :k]
        return ids[best], np.take_along_axis(scores, best, 1)

    def start(batches):
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                own = np.asarray(part.column("vec_id"))
                x = np.stack(part.column("v").to_numpy(zero_copy_only=False))
                ids, scores = sampled(own, x)
                row, column = np.nonzero(scores > -np.inf)
                names, points = known.value
                found = ids[row, column]
                yield pa.record_batch([pa.array(own[row]), pa.array(found),
                                       pa.array(products(x, points, row, np.searchsorted(names, found)))],
                                      ["query_id", "vec_id", "score"])

    def placed(ratio: float, query: bool, held: np.ndarray, least: int):
        def place(batches):
            for batch in batches:
                for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                    x = np.stack(part.column("v").to_numpy(zero_copy_only=False))
                    row, at, own = shared.value.lists(shared.value.lift(x, query), ratio, held, least)
                    bound = np.full(len(x), -np.inf)
                    if query and len(known.value[0]) >= k:
                        slack = 1e-9 * facts.longest * np.linalg.norm(x, axis=1)
                        bound = sampled(np.asarray(part.column("vec_id")), x)[1].min(axis=1) - slack
                    nearest = np.zeros(len(x), np.int64)
                    nearest[row[own]] = at[own]
                    row, shelf = np.unique(np.stack([row, at // together]), axis=1)
                    home = nearest[row] // together == shelf
                    yield pa.record_batch([part.column("vec_id").take(pa.array(row)),
                                           part.column("v").take(pa.array(row)), pa.array(shelf),
                                           pa.array(nearest[row], mask=~home), pa.array(bound[row])],
                                          ["vec_id", "v", "shelf", "nearest", "bound"])
        return place

    kind = "vec_id bigint, v array<double>, shelf bigint, nearest bigint, bound double"
    held = np.zeros(count, np.int64)
    lists = checkpointed(base.mapInArrow(placed(REPLICA_RATIO, False, held, 0), kind))
    for row in lists.where("nearest is not null").groupBy("nearest").count().collect():
        held[row["nearest"]] = row["count"]
    parts = lists.groupBy("shelf").count().select("shelf", F.ceil(F.col("count") / SPLIT).alias("parts"))
    lists = lists.join(F.broadcast(parts), "shelf").select(
        "shelf", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"), "vec_id", "v")
    wanted = (asked.mapInArrow(placed(search_ratio, True, held, k + 1), kind)
              .join(F.broadcast(parts.toDF("shelf", "n_parts")), "shelf")
              .select("shelf", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_parts") - 1)).alias("part"),
                      "vec_id", "v", "bound"))

    def search(ask: pd.DataFrame, have: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(ask) and len(have):
            have = have.sort_values("vec_id")
            ids, x = have.vec_id.to_numpy(), np.stack(have.v.to_numpy())
            for begin in range(0, len(ask), 1000):
                some = ask.iloc[begin:begin + 1000]
                asking = np.stack(some.v.to_numpy())
                scores = asking @ x.T
                scores[some.vec_id.to_numpy()[:, None] == ids[None, :]] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                top = np.take_along_axis(scores, best, 1)
                row, column = np.nonzero((top >= some.bound.to_numpy()[:, None]) & (top > -np.inf))
                at = best[row, column]
                out.append(pd.DataFrame({"query_id": some.vec_id.to_numpy()[row], "vec_id": ids[at],
                                         "score": products(asking, x, row, at)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = (wanted.groupBy("shelf", "part").cogroup(lists.groupBy("shelf", "part"))
             .applyInPandas(search, "query_id bigint, vec_id bigint, score double")
             .union(asked.mapInArrow(start, "query_id bigint, vec_id bigint, score double")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
