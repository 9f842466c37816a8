"""Exact centroid clustering that skips vectors whose centroid can't have changed.

Every vector keeps an upper bound of the distance to its own centroid and a lower
bound of the distance to any other. When centroids move, the upper bound grows by
the own centroid's drift. The lower bound need not shrink by the full drift of
the others: the vectors of a cluster lie in a sphere around its centroid, and
seen from there another centroid comes closer only by the share of its drift that
points that way. That share is bounded in the plane through the sphere's centre
and the moved centroid's old and new place. Only vectors whose bounds overlap
are compared with all centroids.

All values are whole numbers, so distances, sums and ties are exact; the bounds alone
are rounded, and a small margin covers that. Vectors travel packed in blocks with
their bounds. A round is a narrow map over the blocks kept by Spark, so a block
lost with its executor is made again from the rounds before it, alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.whole_vectors import SCALE, takes_part, whole
from cohortflow.llm.words import checkpointed

MARGIN = 1e-9
BLOCK = "ids binary, points binary, own binary, upper binary, lower binary, square binary"
FACTS = "cluster int, place int, amount bigint, reach double"
RESULT = ("vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, "
          "centroid_sha256 string")


def closer_by(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """By how much, at most, a point moving from ``old`` to ``new`` nears any point of a sphere.

    For x at angle t from the direction of the move, seen from its midpoint, the
    distances to ``old`` and ``new`` differ by no more than the length of the move times cos(t).
    The sphere spans the angles within asin(radius / distance) of its centre's.
    """
    move, away = new - old, centre - (old + new) / 2
    drift, distance = float(np.linalg.norm(move)), float(np.linalg.norm(away))
    if drift == 0 or radius >= distance:
        return drift
    angle = np.arccos(np.clip(move @ away / (drift * distance), -1, 1)) - np.arcsin(radius / distance)
    return drift * max(float(np.cos(max(angle, 0.0))), 0.0)


@dataclass
class Centroids:
    """The centroids of a round and what their last move does to the bounds of each cluster's vectors."""

    points: np.ndarray
    drift: np.ndarray
    loosening: np.ndarray

    @classmethod
    def moved(cls, old: np.ndarray, new: np.ndarray, reach: np.ndarray) -> Centroids:
        """``reach`` holds each cluster's largest distance from its old centroid."""
        loosening = [max((closer_by(old[a].astype(float), reach[a] * (1 + MARGIN), old[j].astype(float),
                                    new[j].astype(float)) for j in range(len(old)) if j != a), default=0.0)
                     for a in range(len(old))]
        drift = np.sqrt(((new - old).astype(float)**2).sum(axis=1))
        return cls(new, drift, np.array(loosening))


@dataclass
class Block:
    """Some vectors, the number of each one's centroid, its bounds and its squared distance where known."""

    ids: np.ndarray
    points: np.ndarray
    own: np.ndarray
    upper: np.ndarray
    lower: np.ndarray
    square: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    TYPES = (np.int64, np.int32, np.int32, np.float64, np.float64, np.int64)

    @classmethod
    def read(cls, row: dict) -> Block:
        parts = [np.frombuffer(row[c], t) for c, t in zip(cls.__dataclass_fields__, cls.TYPES)]
        return cls(parts[0], parts[1].reshape(len(parts[0]), -1), *(p.copy() for p in parts[2:]))

    def row(self) -> list[bytes]:
        return [np.ascontiguousarray(getattr(self, c), t).tobytes()
                for c, t in zip(self.__dataclass_fields__, self.TYPES)]

    def assign(self, now: Centroids) -> int:
        """Move every vector to its nearest centroid, the smaller number among equals; tell how many were compared."""
        first = not len(self.square)
        if first:
            self.square = np.zeros(len(self.ids), np.int64)
            open_ = np.arange(len(self.ids))
        else:
            self.upper += now.drift[self.own]
            self.lower -= now.loosening[self.own]
            open_ = np.flatnonzero(self._overlap(slice(None)))
            self._measure(open_, now.points)
            open_ = open_[self._overlap(open_)]
        for some in np.array_split(open_, len(open_) // 4096 + 1):
            apart = np.stack([self._squares(some, p) for p in now.points], axis=1)
            own = apart.argmin(axis=1)
            self.own[some] = own
            self.square[some] = apart[np.arange(len(some)), own]
            self.upper[some] = np.sqrt(self.square[some])
            apart[np.arange(len(some)), own] = np.iinfo(np.int64).max
            self.lower[some] = np.sqrt(apart.min(axis=1)) if len(now.points) > 1 else np.inf
        return len(open_)

    def measure(self, points: np.ndarray) -> None:
        """Work out all exact distances to the own centroids."""
        self._measure(np.arange(len(self.ids)), points)

    def _overlap(self, at: np.ndarray | slice) -> np.ndarray:
        return self.upper[at] * (1 + MARGIN) + MARGIN >= self.lower[at] * (1 - MARGIN)

    def _squares(self, at: np.ndarray, centroid: np.ndarray) -> np.ndarray:
        apart = self.points[at].astype(np.int64) - centroid
        return np.einsum("ij,ij->i", apart, apart)

    def _measure(self, at: np.ndarray, points: np.ndarray) -> None:
        apart = self.points[at].astype(np.int64) - points[self.own[at]]
        self.square[at] = np.einsum("ij,ij->i", apart, apart)
        self.upper[at] = np.sqrt(self.square[at])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _packed(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors that belong to no centroid yet."""
    for batch in batches:
        ids, n = np.asarray(batch.column("vec_id")), batch.num_rows
        block = Block(ids, whole(batch.column("v"), scale), *np.zeros((3, n)))
        yield _record([block.row()])


def _record(rows: list[list[bytes]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, pa.binary()) for c in zip(*rows)], list(Block.__dataclass_fields__))


def _assigned(blocks: DataFrame, now: Centroids) -> DataFrame:
    """The blocks after a round, kept by Spark until the next one has used them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block.read(row)
            block.assign(now)
            yield _record([block.row()])

    return blocks.mapInArrow(run, BLOCK).persist(StorageLevel.MEMORY_AND_DISK)


def _totals(blocks: DataFrame, count: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per cluster the sum of its vectors (exact), their number and the largest upper bound."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, reach = np.zeros((count, size + 1), np.int64), np.zeros(count)
        for row in _rows(batches):
            block = Block.read(row)
            for c in np.unique(block.own):
                members = block.own == c
                sums[c, :size] += block.points[members].sum(axis=0, dtype=np.int64)
                sums[c, size] += members.sum()
                reach[c] = max(reach[c], block.upper[members].max())
        cluster, place = np.nonzero(sums)
        yield pa.record_batch([pa.array(cluster.astype(np.int32)), pa.array(place.astype(np.int32)),
                               pa.array(sums[cluster, place]), pa.array(reach[cluster])],
                              ["cluster", "place", "amount", "reach"])

    found = (blocks.mapInArrow(add, FACTS).groupBy("cluster", "place")
             .agg(F.sum(F.col("amount").cast("decimal(38,0)")).alias("amount"), F.max("reach").alias("reach")).collect())
    sums, reach = np.zeros((count, size + 1), object), np.zeros(count)
    for row in found:
        sums[row.cluster, row.place] = int(row.amount)
        reach[row.cluster] = row.reach if row.place == size else reach[row.cluster]
    return sums[:, :size], sums[:, size], reach


def _inertia(blocks: DataFrame) -> dict[int, int]:
    """Per cluster the sum of its vectors' squared distances."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block.read(row)
            clusters, at = np.unique(block.own, return_inverse=True)
            sums = np.zeros(len(clusters), np.int64)
            np.add.at(sums, at, block.square)
            yield pa.record_batch([pa.array(clusters), pa.array(sums)], ["cluster", "amount"])

    total = F.sum(F.col("amount").cast("decimal(38,0)")).alias("amount")
    rows = blocks.mapInArrow(add, "cluster int, amount bigint").groupBy("cluster").agg(total).collect()
    return {r.cluster: int(r.amount) for r in rows}


def centroid_clusters(vectors: DataFrame, count: int = 8, rounds: int = 10, seed: str = "3", size: int = 64,
                      id_column: str = "vec_id", vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 of every vector that takes part.

    Each component x counts as floor(scale * x). The first centroids are the ``count``
    vectors whose ``seed:id`` has the smallest SHA-256. Each round gives every vector to the
    nearest centroid by squared distance, the smaller number among equals, and then moves each
    centroid to the floored mean of its vectors; one without vectors stays. After the last
    round vectors are given out once more. Vectors that don't have exactly ``size`` components, or
    hold a null or non-finite one or one too large for exact sums, take no part, nor do rows without an id;
    repeated rows count each time. With fewer than ``count`` vectors there are fewer centroids.
    """
    spark = vectors.sparkSession
    base = (vectors.where(F.col(id_column).isNotNull() & takes_part(vector, scale) & (F.size(vector) == size))
            .select(F.col(id_column).alias("vec_id"), F.col(vector).alias("v")))
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = base.orderBy(name, "v").limit(count).toArrow()
    if not first.num_rows:
        return spark.createDataFrame([], RESULT)
    points = whole(first["v"].combine_chunks(), scale)
    still = np.zeros(len(points))
    now = Centroids(points, still, still)

    # The first blocks hold no distances yet, which marks their vectors as new to every centroid.
    blocks, before = _assigned(base.mapInArrow(lambda batches: _packed(batches, scale), BLOCK), now), None
    for _ in range(rounds):
        sums, members, reach = _totals(blocks, len(points), size)
        if before is not None:
            before.unpersist()
        moved = np.array([[int(s // n) for s in row] if n else old.tolist()
                          for row, n, old in zip(sums, members, points)], np.int64)
        now = Centroids.moved(points, moved, reach)
        points, before, blocks = moved, blocks, _assigned(blocks, now)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block.read(row)
            block.measure(points)
            yield _record([block.row()])

    done = checkpointed(blocks.mapInArrow(measured, BLOCK))
    for kept in filter(None, (before, blocks)):
        kept.unpersist()
    inertia = _inertia(done)
    total = sum(inertia.values())
    digests = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points.tolist()]

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block.read(row)
            own = block.own.tolist()
            yield pa.record_batch([pa.array(block.ids), pa.array(block.own), pa.array(block.square),
                                   pa.array([inertia[c] for c in own], pa.int64()),
                                   pa.array([total] * len(own), pa.int64()), pa.array([digests[c] for c in own])],
                                  ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return done.mapInArrow(unpacked, RESULT)
