"""Probability of the words of running text, by mixed predictors of the bits of their codes.

Frequent words, the end of a text and "any other word" have binary codes, short for frequent
ones. Each bit of a code is predicted from the word's frequency in the training texts and from what followed
the last word and the last two words there, across all words of a text. The counts of these
contexts stand in hashed tables. A gate, how often each context was seen, selects the weights that
mix the predictions. Weights are learned online, each part of the texts being predicted before it is counted,
and an adaptive table refines the mixture by how often it proved right.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortflow.llm.words import Words, map_texts, mix, split_words, text_slices

ORDERS = 2
SLOT_BITS = 20
LEVELS = 4
GATES = LEVELS ** ORDERS
STEPS = 24
RATE = 0.1
STATE_ODDS = ((np.arange(256) % 64 - 32) / 4).astype(np.float32)
BLOCK = 1 << 12
LEARN_BYTES = 4 << 20
TASK_TOKENS = 2_000_000
PARTS = 32


@dataclass
class Codes:
    """Symbols 0.. are the words of ``words``, then come the end of a text and any other word.

    The code of symbol ``s`` is ``sides[starts[s]:starts[s + 1]]``, bits that are decided
    at the tree's ``nodes`` there; ``odds`` are the log odds of a 1 there by frequency alone.
    """

    words: pa.Array
    starts: np.ndarray
    nodes: np.ndarray
    sides: np.ndarray
    odds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, times: np.ndarray, ends: float, others: float) -> Codes:
        """The shortest codes for words that occur ``times`` times, most frequent first."""
        weights = np.concatenate([times, [max(ends, 0.5), max(others, 0.5)]])
        n = len(weights)
        order = np.argsort(weights, kind="stable")
        leaves, total = weights[order].tolist(), [0.0] * (n - 1)
        parent, side, odds = np.zeros(2 * n - 1, np.int64), np.zeros(2 * n - 1, bool), np.zeros(n - 1, np.float32)
        leaf = made = 0
        for node in range(n - 1):
            pair = []
            for one in (0, 1):
                if leaf < n and (made >= node or leaves[leaf] <= total[made]):
                    child, weight, leaf = order[leaf], leaves[leaf], leaf + 1
                else:
                    child, weight, made = n + made, total[made], made + 1
                parent[child], side[child] = n + node, one
                pair.append(weight)
            total[node], odds[node] = sum(pair), np.log(pair[1] / pair[0])
        path, symbols, at = [], np.arange(n), np.arange(n)
        while len(at):
            path.append((symbols, parent[at] - n, side[at]))
            up = parent[at] != 2 * n - 2
            symbols, at = symbols[up], parent[at][up]
        symbols, nodes, sides = (np.concatenate(c) for c in zip(*path))
        by_symbol = np.argsort(symbols, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=n))])
        return cls(words, starts, nodes[by_symbol].astype(np.uint32), sides[by_symbol].astype(np.float32),
                   odds[nodes[by_symbol]])

    def running(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The symbols of some texts with their ends, a hash of each context, and which are words."""
        texts, n = len(words.starts) - 1, len(self.words)
        ends = words.starts[1:] + np.arange(texts)
        inner = np.ones(len(words.codes) + texts, bool)
        inner[ends] = False
        known = np.asarray(pc.fill_null(pc.index_in(words.vocab, self.words), n + 1)).astype(np.int64)
        symbols, names = np.full(len(inner), n), np.zeros(len(inner), np.uint64)
        symbols[inner], names[inner] = known[words.codes], words.hashes[words.codes]
        contexts, key = np.zeros((ORDERS, len(inner)), np.uint32), np.zeros(len(inner), np.uint64)
        place = np.arange(len(inner)) - np.repeat(words.starts[:-1] + np.arange(texts), words.counts + 1)
        for k in range(ORDERS):
            before = np.zeros_like(names)
            before[k + 1:] = names[:-k - 1]
            key = mix(key + np.where(place > k, before, 0) + np.uint64(k + 1))
            contexts[k] = key >> np.uint64(32)
        return symbols, contexts, inner


class RunningModel:
    """Counts of each context, the weights of each gate, and the table that refines the mixture."""

    def __init__(self, codes: Codes, counts: np.ndarray, weights: np.ndarray, refine: np.ndarray):
        self.codes, self.weights, self.refine = codes, weights, refine
        self.use(counts)

    def use(self, counts: np.ndarray) -> None:
        """Predict by these counts of zeros and ones from now on.

        Each slot keeps one byte: how often it was seen, and its log odds in steps of a quarter.
        """
        self.state = np.empty((ORDERS, 1 << SLOT_BITS), np.uint8)
        for state, pairs in zip(self.state, counts):
            for i in range(0, len(state), 1 << 15):
                zeros, ones = pairs[2 * i:2 * i + (2 << 15)].reshape(-1, 2).T
                seen, odds = zeros + ones, np.log((ones + np.float32(0.2)) / (zeros + np.float32(0.2)))
                level = (seen > 0).astype(np.uint8) + (seen > 1) + (seen > 4)
                state[i:i + (1 << 15)] = level * np.uint8(64) + np.clip(np.rint(odds * 4) + 32, 0, 63).astype(np.uint8)

    def blocks(self, symbols: np.ndarray, contexts: np.ndarray):
        """For some symbols at a time: where their bits start, the bits, their odds by frequency, a slot per context."""
        for i in range(0, len(symbols), BLOCK):
            part = symbols[i:i + BLOCK]
            first = self.codes.starts[part]
            sizes = self.codes.starts[part + 1] - first
            begins = np.concatenate([[0], np.cumsum(sizes)])
            at = np.repeat(first - begins[:-1], sizes) + np.arange(begins[-1])
            step = self.codes.nodes[at] * np.uint32(0x9E3779B1)
            slots = [(((np.repeat(c[i:i + BLOCK], sizes) ^ step) * np.uint32(0x85EBCA6B))
                      >> np.uint32(32 - SLOT_BITS)).astype(np.int64) for c in contexts]
            yield begins, self.codes.sides[at], self.codes.odds[at], slots

    def mixed(self, frequency: np.ndarray, slots: list[np.ndarray]):
        """What each predictor says, the gate, and the mixture, as log odds."""
        says, gate = [frequency], np.uint8(0)
        for k, slot in enumerate(slots):
            state = self.state[k][slot]
            says.append(STATE_ODDS[state.astype(np.int64)])
            gate = gate * np.uint8(LEVELS) + (state >> np.uint8(6))
        gate = gate.astype(np.int64)
        odds = sum(w[gate] * x for w, x in zip(self.weights, says))
        return says, gate, np.clip(odds, -11.9, 11.9)

    @staticmethod
    def step(odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return gate * STEPS + ((odds + 12) * (STEPS / 24)).astype(np.int64)

    def learn(self, symbols: np.ndarray, contexts: np.ndarray, counts: np.ndarray, hits: np.ndarray) -> None:
        """Predict some text, move the weights and note how the mixture did; then count the text."""
        for _, bits, frequency, slots in self.blocks(symbols, contexts):
            says, gate, odds = self.mixed(frequency, slots)
            p = 1 / (1 + np.exp(-odds))
            ones = bits.astype(np.int64)
            zeros_and_ones = np.bincount(2 * self.step(odds, gate) + ones, minlength=2 * hits.shape[1]).reshape(-1, 2)
            hits += [zeros_and_ones[:, 1], zeros_and_ones.sum(axis=1)]
            error, times = bits - p, zeros_and_ones.reshape(GATES, -1).sum(axis=1) + 50
            for w, x in zip(self.weights, says):
                w += RATE * np.bincount(gate, error * x, GATES) / times
            for k, slot in enumerate(slots):
                np.add.at(counts[k], slot * 2 + ones, np.float32(1))
        self.use(counts)

    def log10(self, symbols: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Log10 of each symbol's probability after its contexts."""
        out = [np.zeros(0)]
        for begins, bits, frequency, slots in self.blocks(symbols, contexts):
            _, gate, odds = self.mixed(frequency, slots)
            p = (1 / (1 + np.exp(-odds)) + self.refine[self.step(odds, gate)]) / 2
            out.append(np.add.reduceat(np.log10(np.abs(p + bits - 1)), begins[:-1], dtype=np.float64))
        return np.concatenate(out)


def _start() -> np.ndarray:
    """Weights before any learning: frequency alone where no context is known, else mostly the longest known one."""
    weights = np.zeros((ORDERS + 1, GATES), np.float32)
    for gate in range(GATES):
        levels = [gate // LEVELS ** (ORDERS - 1 - k) % LEVELS for k in range(ORDERS)]
        trust = np.array([1.0, *(0.4 * level for level in levels)])
        weights[:, gate] = trust / trust.sum()
    return weights


def train_running(texts: DataFrame, codes: Codes, tokens: int) -> RunningModel:
    """Fit the model on every text of ``texts`` (text), which hold about ``tokens`` words.

    Tasks count into tables of fixed size, which are summed in parts; weights are
    averaged by the words behind them.
    """
    shared = texts.sparkSession.sparkContext.broadcast(codes)
    shape = (ORDERS, 2 << SLOT_BITS)

    def learn(batches):
        counts, hits, n = np.zeros(shape, np.float32), np.zeros((2, GATES * STEPS)), 0
        model = RunningModel(shared.value, counts, _start(), np.zeros(0))
        for part in text_slices(batches, size=LEARN_BYTES):
            symbols, contexts, _ = model.codes.running(split_words(part.column("text"), lower=True))
            model.learn(symbols, contexts, counts, hits)
            n += len(symbols)
        if n:
            facts = np.concatenate([[n], n * model.weights.ravel(), hits.ravel()])
            tables = [*np.split(counts.ravel(), PARTS), facts.astype(np.float32)]
            yield pa.record_batch([pa.array(range(PARTS + 1)), pa.array([t.tobytes() for t in tables], pa.binary())],
                                  ["part", "counts"])
        pa.default_memory_pool().release_unused()

    def add(table: pa.Table) -> pa.Table:
        total = 0
        for x in table["counts"]:
            total = total + np.frombuffer(x.as_buffer(), np.float32)
        return pa.table([table["part"][:1], pa.array([total.tobytes()], pa.binary())], ["part", "counts"])

    kind = "part bigint, counts binary"
    rows = sorted(texts.select("text").coalesce(tokens // TASK_TOKENS + 1).mapInArrow(learn, kind)
                  .groupBy("part").applyInArrow(add, kind).collect())
    prior = np.tile(1 / (1 + np.exp(11.5 - np.arange(STEPS) * (24 / STEPS))), GATES)
    if not rows:
        return RunningModel(codes, np.zeros(shape, np.float32), _start(), prior.astype(np.float32))
    counts = np.frombuffer(b"".join(r.counts for r in rows[:-1]), np.float32).reshape(shape)
    facts = np.frombuffer(rows[-1].counts, np.float32)
    weights, hits = facts[1:1 + (ORDERS + 1) * GATES], facts[1 + (ORDERS + 1) * GATES:].reshape(2, -1)
    return RunningModel(codes, counts, (weights / facts[0]).reshape(ORDERS + 1, GATES),
                        ((hits[0] + 20 * prior) / (hits[1] + 20)).astype(np.float32))
