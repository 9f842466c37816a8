"""Language-model scores by logistic mixing of bit predictors.

A text is predicted word by word from what came before, across all its words: see
:mod:`cohortflow.llm.running_words`. Where a text repeats itself, the word that followed the same
three words before is tried first, as often as that held so far in the text.

Words outside the frequent ones share one code. Which of them stands there is told by its
frequency in the training texts and by a byte model, which also covers words never seen. The byte model
predicts a word bit by bit from hashed contexts, its last few bytes of several lengths. Its predictors are
counts over every different training word, mixed like those of the running text. Rare words are
scored once each: texts are cut into slices that keep, per distinct rare word, the texts it stands
in, and the scores are joined to these lists, not to single tokens.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.running_words import Codes, train_running
from cohortflow.llm.words import (checkpointed, hash_strings, map_texts, mix, run_positions, segment_sums,
                                  split_words, stable_order, text_slices)

LENGTHS = (1, 2, 3, 4, 5)
TABLE = 1 << 19
TASK_WORDS = 200_000
RECALL = 3
STEPS = 24
BATCH_WORDS = 4096
RATE = 0.3
SLICE = 16 << 20
FREQUENT = 1 << 16


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


class WordBits:
    """The bits of some words, an end byte included, with their hashed contexts.

    A byte after the same few others is predicted alike in every word, so it stands here once, with
    the number of its ``times``; ``which`` tells for each byte of the words where that is.
    """

    def __init__(self, words: pa.Array):
        sizes = np.asarray(pc.binary_length(words)).astype(np.int64) + 1
        joined = pc.binary_join(pa.array([words.to_pylist()], pa.list_(pa.string())), " ")[0].as_py() or ""
        self.data = np.frombuffer(joined.encode() + b" ", np.uint8).astype(np.uint64)
        self.ends = np.cumsum(sizes)
        place = run_positions(sizes)
        context = np.zeros(len(self.data), np.uint64)
        self.contexts = []
        for back in range(max(LENGTHS) + 1):
            if back:
                earlier = np.zeros_like(self.data)
                earlier[back:] = self.data[:-back]
                context = context * np.uint64(0x9E3779B97F4A7C15) + np.where(place >= back, earlier, 0) + np.uint64(1)
            if back in LENGTHS:
                self.contexts.append(mix(context + np.uint64(back)))
        _, self.which, self.times = np.unique(mix(self.contexts[-1] + self.data), return_inverse=True, return_counts=True)
        one = np.zeros(len(self.times), np.int64)
        one[self.which] = np.arange(len(self.data))
        self.data, self.contexts = self.data[one], [c[one] for c in self.contexts]

    def __iter__(self):
        """For each bit of a byte: what it is, the bits before it, and a table place per context."""
        for bit in range(7, -1, -1):
            node = np.uint64(1 << 7 - bit) | self.data >> np.uint64(bit + 1)
            places = [k * TABLE + (mix(c + node) & np.uint64(TABLE - 1)).astype(np.int64)
                      for k, c in enumerate(self.contexts)]
            yield (self.data >> np.uint64(bit) & np.uint64(1)).astype(np.float32), node.astype(np.int64), places


@dataclass
class ByteModel:
    """Counts per table place, mixing weights per gate, and the table that refines the mixture."""

    ones: np.ndarray
    seen: np.ndarray
    weights: np.ndarray
    refine: np.ndarray

    @cached_property
    def told(self) -> tuple[np.ndarray, np.ndarray]:
        """Per table place the log odds that its counts tell, and whether it has any."""
        return np.log((self.ones + 0.2) / (self.seen - self.ones + 0.2)), self.seen > 0

    def inputs(self, places: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """What each predictor says, as log odds, and the gate."""
        (odds, known), size = self.told, len(places[0])
        x, gate = np.ones((size, len(LENGTHS) + 1), np.float32), np.zeros(size, np.int64)
        for k, place in enumerate(places):
            x[:, k] = odds[place]
            gate[known[place]] = k
        return x, gate

    def inputs_of_others(self, bits: np.ndarray, places: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The same for counted words, each without its own count."""
        x, gate = np.ones((len(bits), len(LENGTHS) + 1), np.float32), np.zeros(len(bits), np.int64)
        for k, place in enumerate(places):
            seen = np.maximum(self.seen[place] - 1, 0)
            ones = np.clip(self.ones[place] - bits, 0, seen)
            x[:, k] = np.log((ones + 0.2) / (seen - ones + 0.2))
            gate[seen > 0] = k
        return x, gate

    def mixed(self, x: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", x, self.weights[gate])

    @staticmethod
    def step(odds: np.ndarray, node: np.ndarray) -> np.ndarray:
        return node * STEPS + np.clip((odds + 12) * (STEPS / 24), 0, STEPS - 1).astype(np.int64)

    def learn(self, words: pa.Array, hits: np.ndarray) -> None:
        """One online pass over a batch: move the weights, then count how the mixture did."""
        grid = WordBits(words)
        for bits, node, places in grid:
            x, gate = self.inputs_of_others(bits, places)
            odds = self.mixed(x, gate)
            error, times = (bits - _squash(odds)) * grid.times, np.bincount(gate, grid.times, len(self.weights))
            for k in range(x.shape[1]):
                self.weights[:, k] += RATE * np.bincount(gate, error * x[:, k], len(times)) / np.maximum(times, 1)
            at = self.step(odds, node)
            hits[0] += np.bincount(at, bits * grid.times, hits.shape[1])
            hits[1] += np.bincount(at, grid.times, hits.shape[1])

    def log10(self, words: pa.Array) -> np.ndarray:
        """Log10 of each word's probability."""
        grid = WordBits(words)
        total = np.zeros(len(grid.data))
        for bits, node, places in grid:
            odds = self.mixed(*self.inputs(places))
            p = (_squash(odds) + self.refine[self.step(odds, node)]) / 2
            total += np.log10(np.where(bits > 0, p, 1 - p))
        return segment_sums(total[grid.which], np.concatenate([[0], grid.ends]))


def recalled(codes: np.ndarray, owners: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Words that the text's own past foretells, and per text the log10 probability spent on foretelling.

    The last three words point to the latest place in the text with the same
    three; the word that followed there is expected with the share of such hits so far.
    """
    hit, spent = np.zeros(len(codes), bool), np.zeros(texts)
    if len(codes) <= RECALL:
        return hit, spent
    key = mix(owners[RECALL:].astype(np.uint64))
    for back in range(RECALL, 0, -1):
        key = key * np.uint64(0x9E3779B97F4A7C15) + mix(codes[RECALL - back:len(codes) - back].astype(np.uint64))
    usable = owners[RECALL:] == owners[:-RECALL]
    at = np.flatnonzero(usable)
    order = at[stable_order(key[at])]
    same = key[order[1:]] == key[order[:-1]]
    asked, past = order[1:][same] + RECALL, order[:-1][same] + RECALL
    turn = np.argsort(asked)
    asked, past = asked[turn], past[turn]
    right = codes[asked] == codes[past]
    hit[asked[right]] = True
    owner = owners[asked]
    first = np.searchsorted(owner, owner)
    so_far = np.concatenate([[0], np.cumsum(right)])
    before = np.arange(len(asked)) - first
    share = (so_far[:-1] - so_far[first] + 0.5) / (before + 2)
    spent += np.bincount(owner, np.log10(np.where(right, share, 1 - share)), texts)
    return hit, spent


def _batches(batches, rows: int = BATCH_WORDS):
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def _joined(batches, rows: int = 50_000):
    """Larger batches, as words then have more of their bytes in common."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def train_bytes(vocabulary: DataFrame) -> ByteModel:
    """Fit the byte model on every different word of ``vocabulary`` (word).

    Tasks count into tables of fixed size and learn weights online; tables are
    summed in parts and weights averaged by the words behind them.
    """
    sc = vocabulary.sparkSession.sparkContext
    size, parts = TABLE * len(LENGTHS), 40
    vocabulary = vocabulary.coalesce(vocabulary.count() // TASK_WORDS + 1)

    def count(batches):
        ones, seen = np.zeros(size, np.float32), np.zeros(size, np.float32)
        for batch in _joined(batches):
            grid = WordBits(batch.column("word"))
            for bits, _, places in grid:
                for k, place in enumerate(places):
                    low, high = k * TABLE, (k + 1) * TABLE
                    ones[low:high] += np.bincount(place - low, bits * grid.times, TABLE)
                    seen[low:high] += np.bincount(place - low, grid.times, TABLE)
        if seen.any():
            yield pa.record_batch([pa.array(range(parts)), *(
                pa.array([x.tobytes() for x in np.split(t, parts)], pa.binary()) for t in (ones, seen))],
                ["part", "ones", "seen"])

    def add(table: pa.Table) -> pa.Table:
        sums = [np.sum([np.frombuffer(x, np.float32) for x in table[c].to_pylist()], axis=0) for c in ("ones", "seen")]
        return pa.table({"part": table["part"][:1], "ones": pa.array([sums[0].tobytes()], pa.binary()),
                         "seen": pa.array([sums[1].tobytes()], pa.binary())})

    kind = "part bigint, ones binary, seen binary"
    rows = sorted(vocabulary.mapInArrow(count, kind).groupBy("part").applyInArrow(add, kind).collect())
    joined = [np.frombuffer(b"".join(r[k] for r in rows), np.float32) if rows else np.zeros(size, np.float32)
              for k in (1, 2)]
    start = np.full((len(LENGTHS), len(LENGTHS) + 1), 0.3, np.float32)
    start[:, -1] = 0
    tables = sc.broadcast(joined)

    def learn(batches):
        hits, model, n = np.zeros((2, 256 * STEPS)), ByteModel(*tables.value, start.copy(), np.zeros(0)), 0
        for batch in _batches(batches):
            model.learn(batch.column("word"), hits)
            n += batch.num_rows
        if n:
            yield pa.record_batch([pa.array([float(n)]), pa.array([model.weights.tobytes()], pa.binary()),
                                   pa.array([hits.tobytes()], pa.binary())], ["n", "weights", "hits"])

    learned = vocabulary.mapInArrow(learn, "n double, weights binary, hits binary").collect()
    weights, hits = start, np.zeros((2, 256 * STEPS))
    if learned:
        weights = np.average([np.frombuffer(r.weights, np.float32).reshape(start.shape) for r in learned], axis=0,
                             weights=[r.n for r in learned]).astype(np.float32)
        hits = np.sum([np.frombuffer(r.hits).reshape(hits.shape) for r in learned], axis=0)
    prior = _squash((np.arange(256 * STEPS) % STEPS + 0.5) * (24 / STEPS) - 12)
    return ByteModel(*joined, weights, ((hits[0] + 4 * prior) / (hits[1] + 4)).astype(np.float32))


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text with a model of the rows where ``learn`` holds.

    A text is its words and one end. Returns doc_id, n_tokens, n_known (seen in
    training), train_tokens, base_score (log10 probability under add-one word
    frequencies), score (the model's) and bits_per_byte. Null texts count as empty.
    """
    texts = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch.column("text"), lower=True)
        taught = np.asarray(batch.column("learn"))[words.owners]
        # Without any word the counts come as whole numbers, whatever the weights are.
        times = np.bincount(words.codes, taught, len(words.vocab)).astype(np.float64)
        return pa.record_batch([words.vocab, pa.array(times)],
                               ["word", "times"])

    counted = checkpointed(map_texts(texts, count, "word string, times double").where("word <> ''")
                           .groupBy("word").agg(F.sum("times").alias("times")))
    ends = texts.where("learn").count()
    facts = counted.where("times > 0").agg(F.count("*").alias("words"), F.coalesce(F.sum("times"), F.lit(0.0)).alias("n"),
                                           F.count_if(F.col("times") == 1).alias("once")).first()
    n, distinct = facts.n + ends, facts.words + (ends > 0)
    frequent = counted.where("times > 0").orderBy(F.desc("times"), "word").limit(FREQUENT).toArrow()
    names, often = frequent["word"].combine_chunks().cast(pa.string()), frequent["times"].to_numpy()
    rest, fresh = facts.n - often.sum(), max(facts.once, 1)
    codes = Codes.of(names, often, ends, rest + fresh)
    sc = docs.sparkSession.sparkContext
    running = sc.broadcast(train_running(texts.where("learn"), codes, int(n)))
    spelling = sc.broadcast(train_bytes(counted.where("times > 0").select("word")))
    base = np.append(np.log10((np.append(often, ends) + 1) / (n + distinct + 1)), 0)

    def rate(batches):
        for batch in _joined(batches):
            batch = batch.filter(pc.invert(pc.is_in(batch.column("word"), running.value.codes.words)))
            if not batch.num_rows:
                continue
            times = np.asarray(batch.column("times"))
            spelled = 10 ** np.maximum(spelling.value.log10(batch.column("word")), -300)
            yield pa.record_batch([pa.array(hash_strings(batch.column("word")).view(np.int64)), pa.array(times > 0),
                                   pa.array(np.log10((times + 1) / (n + distinct + 1))),
                                   pa.array(np.log10((times + fresh * spelled) / (rest + fresh)))],
                                  ["word", "known", "base", "score"])

    rated = counted.mapInArrow(rate, "word bigint, known boolean, base double, score double")
    head = pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                      ("base", pa.float64()), ("score", pa.float64()), ("bytes", pa.int64())])

    def postings(batches):
        task, model = TaskContext.get().partitionId(), running.value
        for i, part in enumerate(text_slices(batches, size=SLICE)):
            words = split_words(part.column("text"), lower=True)
            symbols, contexts, inner = model.codes.running(words)
            hit, spent = recalled(words.codes, words.owners, part.num_rows)
            open_ = np.ones(len(symbols), bool)
            open_[inner] = ~hit
            told = np.zeros(len(symbols))
            told[open_] = model.log10(symbols[open_], contexts[:, open_])
            starts = words.starts + np.arange(part.num_rows + 1)
            rare = symbols == len(names) + 1
            known = ~rare if ends else symbols < len(names)
            bytes_ = np.asarray(pc.fill_null(pc.binary_length(part.column("text")), 0)).astype(np.int64)
            heads = pa.StructArray.from_arrays([part.column("doc_id").cast(pa.int64()), *map(pa.array, (
                words.counts + 1, segment_sums(known.astype(np.int64), starts), segment_sums(base[symbols], starts),
                segment_sums(told, starts) + spent, bytes_))], fields=list(head))
            at = rare[inner]
            order = np.flatnonzero(at)[np.argsort(words.codes[at], kind="stable")]
            owners = (2 * words.owners + hit).astype(np.int32)[order]
            counts = np.bincount(words.codes[at], minlength=len(words.vocab))
            there = counts > 0
            offsets = np.concatenate([[0], np.cumsum(counts[there] * 4)]).astype(np.int32)
            lists = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(owners)])
            key, columns = task << 24 | i, ["slice", "word", "owners", "texts"]
            yield pa.record_batch([pa.array([key]), pa.nulls(1, pa.int64()), pa.array([b""]),
                                   pa.ListArray.from_arrays(pa.array([0, len(heads)], pa.int32()), heads)], columns)
            # Empty lists, not nulls: Spark's Arrow writer goes over all earlier nulls of a batch again for every row.
            none = pa.ListArray.from_arrays(pa.array(np.zeros(len(offsets), np.int32)), heads[:0])
            yield pa.record_batch([pa.array(np.full(len(lists), key)), pa.array(words.hashes[there].view(np.int64)),
                                   lists, none], columns)

    listed = texts.mapInArrow(postings, "slice bigint, word bigint, owners binary, texts array<struct<doc_id: bigint, "
                                        "n_tokens: bigint, n_known: bigint, base: double, score: double, bytes: bigint>>")

    def gather(table: pa.Table) -> pa.Table:
        heads = table.filter(pc.greater(pc.list_value_length(table["texts"]), 0))["texts"].combine_chunks().flatten()
        doc, tokens, known, plain, score, bytes_ = heads.flatten()
        table = table.filter(pc.is_valid(table["base"])).combine_chunks()
        times = np.asarray(pc.binary_length(table["owners"])).astype(np.int64) // 4
        owner = np.frombuffer(b"".join(table["owners"].to_pylist()), np.int32)
        open_, owner = owner % 2 == 0, owner // 2
        rare = [np.bincount(owner, np.repeat(table[c].to_numpy().astype(np.float64), times) * use, len(doc))
                for c, use in (("known", 1), ("base", 1), ("score", open_))]
        score = score.to_numpy() + rare[2]
        return pa.table({"doc_id": doc, "n_tokens": tokens, "n_known": known.to_numpy() + rare[0].astype(np.int64),
                         "train_tokens": np.full(len(doc), int(n)), "base_score": plain.to_numpy() + rare[1],
                         "score": score, "bits_per_byte": -score / np.log10(2) / (bytes_.to_numpy() + 1)})

    return (listed.join(rated, "word", "left").select("slice", "owners", "texts", "known", "base", "score")
            .groupBy("slice").applyInArrow(gather, "doc_id bigint, n_tokens bigint, n_known bigint, "
                                                   "train_tokens bigint, base_score double, score double, "
                                                   "bits_per_byte double"))
