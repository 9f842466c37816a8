"""Passages that repeat across texts, exactly or with small edits.

Texts share seeds, hashes of five words picked by winnowing: of every eight
neighbours the smallest one. Each seed is compared with its first occurrence
only, so a passage in many texts costs one row per text. Of the seeds that several texts have,
two and four in a row are keys too, with first occurrences of their own: they lead to the text
that has the whole passage where older ones have parts of it. A text's seeds that
keep their order in the source are chained, gaps costing by their length; a Fenwick tree gives
the best chain that can precede a seed. An alignment of the words around each chain then
decides how far the passage reaches and how much of it agrees.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.jaccard_join import N_WORDS, ngram_hashes
from cohortflow.llm.words import checkpointed, map_texts, mix, split_words

NEIGHBOURS = 8
SLACK = 32
GAP_COST = 0.1
MIN_WORDS = 50
MIN_SHARE = 0.75
MARGIN = 50
RESYNC = 10
LINK = {"source_id": "bigint", "source_a": "bigint", "source_b": "bigint", "chain": "binary"}
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def winnow(hashes: np.ndarray, window: int = NEIGHBOURS) -> np.ndarray:
    """Positions whose hash is the smallest of some ``window`` neighbours (a power of two)."""
    if len(hashes) <= window:
        return np.flatnonzero(hashes == hashes.min()) if len(hashes) else np.zeros(0, np.int64)
    low, step = hashes, 1
    while step < window:
        low, step = np.minimum(low[:-step], low[step:]), 2 * step
    top = np.concatenate([np.full(window - 1, low[0]), low, np.full(window - 1, low[-1])])
    step = 1
    while step < window:
        top, step = np.maximum(top[:-step], top[step:]), 2 * step
    return np.flatnonzero(top[:len(hashes)] == hashes)


def _rows_of_seeds(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keys of two and of four neighbouring seeds of a text, and where the first and the last of them are.

    Seeds that first stood in one text at the same distances need no key: theirs would lead to the same place.
    """
    lists = batch.column("held")
    owner = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(lists.offsets)))
    flat = lists.flatten()
    seed, at, source, there = (np.asarray(flat.field(k)).astype(np.int64) for k in range(4))
    order = np.lexsort((at, owner))
    owner, at, rolled = owner[order], at[order], seed[order].view(np.uint64)
    run = np.cumsum(np.append(0, (np.diff(source[order]) != 0) | (np.diff(at - there[order]) != 0)))
    keys, begins, ends = [], [], []
    for step in (1, 2):
        if len(rolled) > step:
            rolled = mix(rolled[:-step] * np.uint64(0x9E3779B97F4A7C15) + rolled[step:])
            begin, end = np.arange(len(rolled)), np.arange(len(at) - len(rolled), len(at))
            whole = (owner[begin] == owner[end]) & (run[begin] != run[end])
            keys.append(rolled[whole])
            begins.append(begin[whole])
            ends.append(end[whole])
    key, begin, end = (np.concatenate([np.zeros(0, t), *c]) for c, t in
                       ((keys, np.uint64), (begins, np.int64), (ends, np.int64)))
    return pa.record_batch([pa.array(key.view(np.int64)), batch.column("doc_id").take(pa.array(owner[begin])),
                            pa.array(at[begin].astype(np.int32)), pa.array(at[end].astype(np.int32))],
                           ["seed", "doc_id", "at", "end"])


def _with_first(found: DataFrame, places: list[str]) -> DataFrame:
    """The rows whose seed several texts have, with its first occurrence: source_id and source_ places."""
    same = Window.partitionBy("seed")
    # Dealt before the structs for the window are made, so only the plain columns travel.
    return (found.repartition("seed").withColumns({"first": F.min(F.struct("doc_id", *places)).over(same),
                                                  "last": F.max("doc_id").over(same)})
            .where("first.doc_id <> last")
            .select(*found.columns, F.col("first.doc_id").alias("source_id"),
                    *(F.col(f"first.{c}").alias(f"source_{c}") for c in places)))


class BestBefore:
    """A Fenwick tree of (score, item): the best one at places before a given one."""

    def __init__(self, size: int):
        self.best = [(-1e18, -1)] * (size + 1)

    def put(self, place: int, value: tuple[float, int]) -> None:
        place += 1
        while place < len(self.best):
            if value > self.best[place]:
                self.best[place] = value
            place += place & -place

    def before(self, place: int) -> tuple[float, int]:
        found = (-1e18, -1)
        while place:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def chain_seeds(at: np.ndarray, source_at: np.ndarray) -> list[np.ndarray]:
    """Split seeds, sorted by position, into chains that ascend in both texts.

    A chain's score is :data:`N_WORDS` per seed less :data:`GAP_COST` per word
    of distance in either text; a seed starts a chain where that is better.
    """
    shift = at - source_at
    if (shift == shift[0]).all():
        breaks = np.flatnonzero(2 * GAP_COST * np.diff(at) >= N_WORDS) + 1
        return np.split(np.arange(len(at)), breaks)
    places, rank = np.unique(source_at, return_inverse=True)
    tree, score, link = BestBefore(len(places)), [0.0] * len(at), [-1] * len(at)
    waiting: list[int] = []
    for i, (x, y, r) in enumerate(zip(at.tolist(), source_at.tolist(), rank.tolist())):
        if waiting and at[waiting[0]] < x:
            for j in waiting:
                tree.put(int(rank[j]), (score[j] + GAP_COST * float(at[j] + source_at[j]), j))
            waiting = []
        best, j = tree.before(r)
        gain = best - GAP_COST * (x + y)
        score[i], link[i] = (N_WORDS + gain, j) if gain > 0 else (float(N_WORDS), -1)
        waiting.append(i)
    used, chains = [False] * len(at), []
    for i in sorted(range(len(at)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = link[i]
        if chain:
            chains.append(np.array(chain[::-1]))
    return chains


def _forward(x: np.ndarray, y: np.ndarray, ahead: list[tuple[int, int]]) -> tuple[int, int, int]:
    """Align from the start of both: words reached in each, and how many agree.

    After a difference it goes on at the nearest place where three words agree
    again, or at the next chained seed ``ahead``.
    """
    i = j = agreed = 0
    end = (0, 0, 0)
    while i < len(x) and j < len(y):
        n = min(len(x) - i, len(y) - j)
        differ = np.flatnonzero(x[i:i + n] != y[j:j + n])
        run = int(differ[0]) if len(differ) else n
        i, j, agreed = i + run, j + run, agreed + run
        if run:
            end = (i, j, agreed)
        following = None
        for total in range(1, 2 * RESYNC + 1):
            for a in range(max(0, total - RESYNC), min(total, RESYNC) + 1):
                p, q = i + a, j + total - a
                if q + 3 <= len(y) and p + 3 <= len(x) and x[p] == y[q] and (x[p:p + 3] == y[q:q + 3]).all():
                    following = (p, q)
                    break
            if following:
                break
        following = following or next((s for s in ahead if s[0] > i and s[1] > j), None)
        if following is None:
            break
        i, j = following
    return end


def align(x: np.ndarray, y: np.ndarray, seeds: list[tuple[int, int]]) -> tuple[int, int, int, int, int]:
    """Begin and end of the passage in ``x`` and in ``y``, and the number of words that agree."""
    i, j = seeds[0]
    right = _forward(x[i:], y[j:], [(a - i, b - j) for a, b in seeds[1:]])
    left = _forward(x[:i][::-1], y[:j][::-1], [])
    return i - left[0], i + right[0], j - left[1], j + right[1], left[2] + right[2]


def _chains(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Chains of each text with each of its sources, with the stretches of words to compare."""
    rows: list[tuple[int, int, int, int, int, int, bytes]] = []
    for doc, seeds in zip(batch.column("doc_id").to_pylist(), batch.column("seeds")):
        flat = seeds.values
        source, at, there, end, end_there = (flat.field(k).to_numpy(zero_copy_only=False).astype(np.int64)
                                             for k in range(5))
        source, at, there = np.tile(source, 2), np.append(at, end), np.append(there, end_there)
        order = np.lexsort((there, at, source))
        source, at, there = source[order], at[order], there[order]
        new = np.ones(len(source), bool)
        new[1:] = (np.diff(source) != 0) | (np.diff(at) != 0) | (np.diff(there) != 0)
        source, at, there = source[new], at[new], there[new]
        for own in np.split(np.arange(len(source)), np.flatnonzero(np.diff(source)) + 1):
            for chain in chain_seeds(at[own], there[own]):
                x, y = at[own][chain], there[own][chain]
                if x[-1] - x[0] + N_WORDS + SLACK >= MIN_WORDS:
                    rows.append((doc, int(source[own[0]]), max(0, int(x[0]) - MARGIN), int(x[-1]) + N_WORDS + MARGIN,
                                 max(0, int(y[0]) - MARGIN), int(y[-1]) + N_WORDS + MARGIN,
                                 np.stack([x, y]).astype(np.int32).tobytes()))
    names = ["doc_id", "source_id", "a", "b", "source_a", "source_b", "chain"]
    types = [pa.int64()] * 6 + [pa.binary()]
    return pa.record_batch([pa.array([r[k] for r in rows], types[k]) for k in range(7)], names)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, min_share: float = MIN_SHARE) -> DataFrame:
    """Passages of ``docs`` that an earlier text (by doc_id) has too.

    One row per passage: doc_id, start and end (words, end exclusive), the same of the source
    text, and n_agreed words. A passage has ``min_words`` words or more, ``min_share`` of them agreeing.
    Rows without an id or text have none; repeats within one text don't count.
    """
    texts = docs.select("doc_id", "text").dropna()

    def seeds(batch: pa.RecordBatch) -> pa.RecordBatch:
        with np.errstate(over="ignore"):
            hashes, counts = ngram_hashes(split_words(batch.column("text"), lower=True), N_WORDS)
        picked = winnow(hashes)
        owner = np.repeat(np.arange(len(counts)), counts)[picked]
        at = picked - (np.cumsum(counts) - counts)[owner]
        return pa.record_batch([pa.array(hashes[picked].view(np.int64)), batch.column("doc_id").take(pa.array(owner)),
                                pa.array(at.astype(np.int32))], ["seed", "doc_id", "at"])

    found = map_texts(texts, seeds, "seed bigint, doc_id bigint, at int")
    held = checkpointed(_with_first(found, ["at"]).groupBy("doc_id")
                        .agg(F.collect_set(F.struct("seed", "at", "source_id", "source_at")).alias("held")))
    rows = held.mapInArrow(lambda batches: map(_rows_of_seeds, batches), "seed bigint, doc_id bigint, at int, end int")
    columns = ["doc_id", "source_id", "at", "source_at", "end", "source_end"]
    single = held.select("doc_id", F.inline("held")).withColumns({"end": F.col("at"), "source_end": F.col("source_at")})
    linked = single.select(columns).union(_with_first(rows, ["at", "end"]).select(columns))
    chains = checkpointed(linked.where("doc_id <> source_id")
                          .groupBy("doc_id").agg(F.collect_set(F.struct("source_id", "at", "source_at", "end", "source_end"))
                               .alias("seeds"))
                          .mapInArrow(lambda batches: map(_chains, batches),
                                      "doc_id bigint, source_id bigint, a bigint, b bigint, source_a bigint, "
                                      "source_b bigint, chain binary"))

    # A text's own stretches carry their chain along; those of a source are asked for once.
    asked = (chains.select("doc_id", F.struct("a", "b", "source_id", "source_a", "source_b", "chain").alias("span"))
             .union(chains.select("source_id", "source_a", "source_b").distinct()
                    .select("source_id", F.struct(F.col("source_a").alias("a"), F.col("source_b").alias("b"),
                                                  *(F.lit(None).cast(t).alias(c) for c, t in LINK.items()))))
             .groupBy("doc_id").agg(F.collect_list("span").alias("asked")))

    def stretches(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch.column("text"), lower=True)
        lists = batch.column("asked")
        spans = lists.flatten()
        rows = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(lists.offsets)))
        out, last = [], -1
        for i, a, b in zip(rows.tolist(), spans.field("a").to_pylist(), spans.field("b").to_pylist()):
            if i != last:
                own = words.hashes[words.codes[words.starts[i]:words.starts[i + 1]]].astype(np.uint32)
                last = i
            out.append(own[a:b].tobytes())
        return pa.record_batch([batch.column("doc_id").take(pa.array(rows)), *(spans.field(c) for c in ("a", "b", *LINK)),
                                pa.array(out, pa.binary())], ["doc_id", "a", "b", *LINK, "words"])

    parts = checkpointed(map_texts(texts.join(asked, "doc_id"), stretches,
                                   ", ".join(["doc_id bigint, a bigint, b bigint", *(f"{c} {t}" for c, t in LINK.items()),
                                              "words binary"])))
    sources = parts.where("source_id is null").select("doc_id", "a", "b", "words").toDF(
        "source_id", "source_a", "source_b", "source_words")

    def compare(batches):
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                x, y = np.frombuffer(r["words"], np.uint32), np.frombuffer(r["source_words"], np.uint32)
                chain = np.frombuffer(r["chain"], np.int32).reshape(2, -1)
                seeds_ = list(zip((chain[0] - r["a"]).tolist(), (chain[1] - r["source_a"]).tolist()))
                a, b, c, d, agreed = align(x, y, seeds_)
                if b - a >= min_words and agreed >= min_share * max(b - a, d - c):
                    rows.append((r["doc_id"], a + r["a"], b + r["a"], r["source_id"],
                                 c + r["source_a"], d + r["source_a"], agreed))
            names = ["doc_id", "start", "end", "source_id", "source_start", "source_end", "n_agreed"]
            yield pa.record_batch([pa.array([r[k] for r in rows], pa.int64()) for k in range(7)], names)

    return (parts.where("source_id is not null").join(sources, ["source_id", "source_a", "source_b"])
            .mapInArrow(compare, "doc_id bigint, start bigint, end bigint, source_id bigint, "
                                 "source_start bigint, source_end bigint, n_agreed bigint").distinct())


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs``, all columns, without the words of ``passages`` (doc_id, start, end).

    A column ``n_chars`` follows the text. Texts of which no word is left go.
    """
    columns = docs.columns
    own_name = "_" + max(columns, key=len)  # no column has it, as none is that long
    spans = passages.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias(own_name))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, kept = batch.column("text").to_pylist(), []
        for i, own in enumerate(batch.column(own_name).to_pylist()):
            if own:
                words = [m.span() for m in WORD.finditer(texts[i])]
                out, at = [], 0
                for span in sorted(own, key=lambda s: s["start"]):
                    if span["end"] > at:
                        begin = max(span["start"], at)
                        out.append((words[at][0] if at else 0, words[begin][0]))
                        at = span["end"]
                out.append((words[at][0], len(texts[i])) if at < len(words) else (0, 0))
                texts[i] = "".join(texts[i][a:b] for a, b in out)
            kept.append(not own or bool(WORD.search(texts[i])))
        column = pa.array(texts, batch.schema.field("text").type)
        new = {"text": column}
        if "n_chars" in columns:
            kind = batch.schema.field("n_chars").type
            touched = pc.is_valid(batch.column(own_name))
            new["n_chars"] = pc.if_else(touched, pc.utf8_length(column).cast(kind), batch.column("n_chars"))
        return pa.record_batch([new.get(c, batch.column(c)) for c in columns], columns).filter(pa.array(kept))

    return map_texts(docs.join(spans, "doc_id", "left").select(*columns, own_name), cut, docs.schema)
