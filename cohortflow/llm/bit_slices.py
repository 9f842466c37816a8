"""Exact top-k search by inner product over a bit-sliced index.

An attribute of a stripe of rows is stored as slices: one bitmap per binary
digit, one bit per row. A query's score is the sum of its attributes' slices,
each shifted to the digits of the query's own component, and that sum is worked
out for all rows at once with bitmap logic. The rows with the largest sums are
then picked slice by slice, from the most significant one down; rows that still
tie at the boundary go by their id.

Every query meets every stripe. Queries and rows are dealt into groups of
bounded size, so that one task holds one stripe and one group of queries, and
returns no more than ``k`` rows a query.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.whole_vectors import SCALE, takes_part, whole

STRIPE_ROWS = 8192
GROUP_QUERIES = 16_384
RESULT = "query_id bigint, rank int, vec_id bigint, score bigint"
_ALL = np.uint64(2**64 - 1)


def pack_rows(flags: np.ndarray) -> np.ndarray:
    """Bitmaps of 64-bit words from 0/1 flags, a row of flags each; missing rows are 0."""
    packed = np.packbits(flags.astype(np.uint8), axis=-1, bitorder="little")
    spare = -packed.shape[-1] % 8
    return np.ascontiguousarray(np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, spare)])).view(np.uint64)


def rows_of(bitmap: np.ndarray) -> np.ndarray:
    """The rows whose bit is set, ascending."""
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _carry_save(numbers: np.ndarray, width: int) -> np.ndarray:
    """At most two sliced numbers (number, slice, word) with the sum of the given ones.

    ``width`` slices must be enough for that sum: all parts are positive, so no carry leaves the top.
    """
    while len(numbers) > 2:
        third, slices = len(numbers) // 3, numbers.shape[1]
        wider = min(slices + 1, width)
        a, b, c = numbers[:third], numbers[third:2 * third], numbers[2 * third:3 * third]
        either = a ^ b
        out = np.zeros((len(numbers) - third, wider, numbers.shape[2]), np.uint64)
        np.bitwise_xor(either, c, out=out[:third, :slices])
        either &= c
        either |= a & b
        out[third:2 * third, 1:] = either[:, :wider - 1]
        out[2 * third:, :slices] = numbers[3 * third:]
        numbers = out
    return numbers


def _widened(numbers: np.ndarray, slices: int, shift: int = 0) -> np.ndarray:
    """The same numbers times 2**shift, in ``slices`` slices."""
    out = np.zeros((len(numbers), slices, numbers.shape[2]), np.uint64)
    kept = min(numbers.shape[1], slices - shift)
    out[:, shift:shift + kept] = numbers[:, :kept]
    return out


@dataclass
class SlicedIndex:
    """Slices (attribute, digit, word) of each value's distance from its attribute's least one."""

    slices: np.ndarray
    least: np.ndarray
    rows: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> SlicedIndex:
        """Index a row of whole numbers per vector."""
        least = values.min(axis=0)
        above = (values - least).T
        digits = max(int(above.max()).bit_length(), 1)
        slices = np.stack([pack_rows((above >> d) & 1) for d in range(digits)], axis=1)
        return cls(slices, least, pack_rows(np.ones(len(values), np.uint8)))

    def score(self, query: np.ndarray) -> tuple[np.ndarray, int]:
        """Slices of a sum per row, and what to add to it to get the inner product.

        Where the query is negative, its size times the complement of the value is added.
        """
        digits, size = self.slices.shape[1], np.abs(query)
        full = 2**digits - 1
        offset = int((query * (self.least + np.where(query < 0, full, 0))).sum())
        signed = self.slices ^ np.where(query < 0, _ALL, np.uint64(0))[:, None, None]
        width = max((int(size.sum()) * full).bit_length(), 1)
        total = np.zeros((1, 1, self.slices.shape[2]), np.uint64)
        for digit in reversed(range(int(size.max()).bit_length())):
            chosen = signed[(size >> digit) & 1 == 1]
            part = _carry_save(chosen, (max(len(chosen), 1) * full).bit_length())
            total = _carry_save(np.concatenate([_widened(total, width, 1), _widened(part, width)]), width)
        if len(total) < 2:
            return _widened(total, width)[0], offset
        out, carry = np.empty_like(total[0]), np.zeros_like(total[0, 0])
        for i, (a, b) in enumerate(zip(*total)):
            either = a ^ b
            out[i] = either ^ carry
            carry = (a & b) | (either & carry)
        return out, offset

    def top(self, query: np.ndarray, k: int, leave_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` rows with the largest inner products, earlier rows first among equals, and those products."""
        sums, offset = self.score(query)
        sure, level = np.zeros_like(self.rows), self.rows & ~leave_out
        for digit in sums[::-1]:
            high = level & digit
            if int(np.bitwise_count(sure | high).sum()) > k:
                level = high
            else:
                sure, level = sure | high, level & ~digit
        found = rows_of(sure)
        found = np.concatenate([found, rows_of(level)[:k - len(found)]])
        bits = (sums[:, found // 64] >> (found % 64).astype(np.uint64)) & np.uint64(1)
        products = (bits << np.arange(len(sums), dtype=np.uint64)[:, None]).sum(axis=0).astype(np.int64) + offset
        return found, products


def _unique_rows(table: pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and whole components in order of the id; equal rows count once."""
    if not table.num_rows:
        return np.zeros(0, np.int64), np.zeros((0, 0), np.int64)
    both = np.column_stack([np.asarray(table["vec_id"]), whole(table["v"].combine_chunks(), scale)])
    both = np.unique(both, axis=0)
    return both[:, 0], both[:, 1:]


def _search(queries: pa.Table, stripe: pa.Table, k: int, scale: int) -> pa.Table:
    """The best rows of one stripe for each query of one group."""
    asked, wanted = _unique_rows(queries, scale)
    ids, values = _unique_rows(stripe, scale)
    found = []
    if len(asked) and len(ids):
        index = SlicedIndex.build(values)
        for own, query in zip(asked, wanted):
            left_out = np.zeros_like(index.rows)
            begin, end = np.searchsorted(ids, [own, own + 1])
            if end > begin:
                left_out = pack_rows(np.isin(np.arange(len(index.rows) * 64), np.arange(begin, end)))
            rows, products = index.top(query, k, left_out)
            found.append((np.full(len(rows), own), ids[rows], products))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id",
                 vector: str = "embedding", scale: int = SCALE, stripe_rows: int = STRIPE_ROWS,
                 group_queries: int = GROUP_QUERIES) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` vectors with the largest whole-number inner product.

    Each component x counts as floor(scale * x). A query never finds a row with its own
    id; ties go to the smaller id, and fewer than ``k`` other vectors are all returned.
    Vectors that are null, empty, hold a null or non-finite component or one too large for exact
    sums take no part, nor do rows without an id. A vector is compared with those of its own
    length only. Equal rows count once.
    """
    pick = [F.col(id_column).alias("vec_id"), F.col(vector).alias("v"), F.size(vector).alias("length")]
    base, asked = (t.where(F.col(id_column).isNotNull() & takes_part(vector, scale)).select(*pick)
                   for t in (vectors, queries))
    stripes, groups = max(1, -(-base.count() // stripe_rows)), max(1, -(-asked.count() // group_queries))
    own = F.xxhash64("vec_id")
    base = base.select("*", F.pmod(own, F.lit(stripes)).cast("int").alias("stripe"),
                       F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    asked = asked.select("*", F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe"),
                         F.pmod(own, F.lit(groups)).cast("int").alias("group"))
    keys = ("length", "stripe", "group")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search(left, right, k, scale)

    found = asked.groupBy(*keys).cogroup(base.groupBy(*keys)).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
