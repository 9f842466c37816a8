"""Byte-pair encoding with a segment tree over the ranks of adjacent pairs.

The tree's root names the leftmost pair of lowest rank; joining it changes
three leaves and their paths. Trees of many words are updated together, one
row each, and every distinct piece of text is encoded once per slice.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cohortflow.llm.words import map_texts, run_positions, split_words

NONE = np.int64(2**62)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself, or the next one from U+0100 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b if b in own else next(other)) for b in range(256)]


class PairTreeEncoder:
    """Encodes by the vocabulary file of a byte-pair encoder that marks word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        library = Tokenizer.from_file(path)
        self.normalize = library.normalizer.normalize_str
        vocab, end = model["model"]["vocab"], model["model"]["end_of_word_suffix"]
        self.pieces = regex.compile(model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.special_at = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.names = np.empty(len(vocab) + len(self.special), object)
        for name, i in [*vocab.items(), *self.special.items()]:
            self.names[i] = name
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + end] for c in letters])
        pairs = [(vocab[a] << 20 | vocab[b], rank, vocab[a + b])
                 for rank, (a, b) in enumerate(model["model"]["merges"])]
        self.pair_keys, self.pair_ranks, self.pair_ids = map(np.array, zip(*sorted(pairs)))

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joined id of each pair; pairs that never join have the rank NONE."""
        key = left << 20 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        known = (self.pair_keys[at] == key) & (right >= 0)
        return np.where(known, self.pair_ranks[at], NONE), self.pair_ids[at]

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Join pairs in each row until none is left; rows are filled up with -1 and so is the result."""
        rows, width = symbols.shape
        symbols = np.hstack([symbols, np.full((rows, 1), -1)])
        leaves = 1 << max(width - 1, 1).bit_length()
        tree = np.full((rows, 2 * leaves), NONE)
        rank, _ = self._pairs(symbols[:, :-1], symbols[:, 1:])
        tree[:, leaves:leaves + width] = np.where(rank < NONE, rank * leaves + np.arange(width), NONE)
        for level in range(leaves.bit_length() - 2, -1, -1):
            a = 1 << level
            tree[:, a:2 * a] = np.minimum(tree[:, 2 * a:4 * a:2], tree[:, 2 * a + 1:4 * a:2])
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (rows, 1))
        before = np.tile(np.arange(-1, width), (rows, 1))

        def put(row: np.ndarray, leaf: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
            rank, _ = self._pairs(left, right)
            node = leaves + leaf
            tree[row, node] = np.where(rank < NONE, rank * leaves + leaf, NONE)
            while node[0] > 1:
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        row = np.flatnonzero(tree[:, 1] < NONE)
        while len(row):
            at = tree[row, 1] % leaves
            gone = after[row, at]
            symbols[row, at] = self._pairs(symbols[row, at], symbols[row, gone])[1]
            symbols[row, gone] = -1
            following = after[row, gone]
            after[row, at], before[row, following] = following, at
            put(row, gone, np.full(len(row), -1), np.full(len(row), -1))
            put(row, at, symbols[row, at], symbols[row, following])
            ahead = before[row, at]
            some = ahead >= 0
            if some.any():
                put(row[some], ahead[some], symbols[row[some], ahead[some]], symbols[row[some], at[some]])
            row = row[tree[row, 1] < NONE]
        return symbols[:, :-1]

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in order, and how many each has."""
        data = [p.encode() for p in pieces]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        begins = np.cumsum(sizes) - sizes
        flat = np.frombuffer(b"".join(data), np.uint8)
        counts, found = np.zeros(len(data), np.int64), {}
        edges = [0, 4, 8, 16, 32]
        while edges[-1] < (sizes.max() if len(sizes) else 0):
            edges.append(2 * edges[-1])
        for low, high in zip(edges, edges[1:]):
            group = np.flatnonzero((sizes > low) & (sizes <= high))
            for some in np.array_split(group, len(group) * high // 500_000 + 1):
                if len(some):
                    column = np.arange(high)
                    inside = column < sizes[some, None]
                    byte = flat[np.minimum(begins[some, None] + column, len(flat) - 1)]
                    ending = column == sizes[some, None] - 1
                    ids = self.merge(np.where(inside, np.where(ending, self.last[byte], self.inner[byte]), -1))
                    counts[some] = (ids >= 0).sum(axis=1)
                    found[int(some[0])] = (some, ids[ids >= 0])
        out = np.zeros(counts.sum(), np.int64)
        place = np.cumsum(counts) - counts
        for some, ids in found.values():
            out[np.repeat(place[some], counts[some]) + run_positions(counts[some])] = ids
        return out, counts

    def encode_words(self, vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word of a text and how many it has; white space never joins words."""
        plain = np.asarray(pc.string_is_ascii(vocab))
        lower = pc.ascii_lower(vocab).to_pylist()
        number: dict[object, int] = {}
        parts, sizes = [], []
        split = self.pieces.findall
        for i, word in enumerate(lower):
            if not plain[i]:
                word = vocab[i].as_py()
            if "<|" in word and self.special_at.search(vocab[i].as_py()):
                got: list[object] = []
                for part in self.special_at.split(vocab[i].as_py()):
                    got += [self.special[part]] if part in self.special else split(self.normalize(part))
            else:
                got = split(word if plain[i] else self.normalize(word))
            sizes.append(len(got))
            for part in got:
                parts.append(number.setdefault(part, len(number)))
        texts = [p if isinstance(p, str) else "" for p in number]
        ids, counts = self.encode_pieces(texts)
        fixed = {n: p for p, n in number.items() if isinstance(p, int)}
        if fixed:
            where = np.cumsum(counts)[list(fixed)]
            ids = np.insert(ids, where, list(fixed.values()))
            counts[list(fixed)] = 1
        parts_, sizes_ = np.array(parts, np.int64), np.array(sizes, np.int64)
        times = counts[parts_]
        begins = (np.cumsum(counts) - counts)[parts_]
        total = np.concatenate([[0], np.cumsum(times)])
        ends = np.cumsum(sizes_)
        return ids[np.repeat(begins, times) + run_positions(times)], total[ends] - total[ends - sizes_]

    def encode(self, texts: pa.Array) -> tuple[list[np.ndarray], list[str]]:
        """The ids of each text, and the text that they decode to: their names with a space between."""
        words = split_words(texts)
        ids, counts = self.encode_words(words.vocab)
        begins = np.cumsum(counts) - counts
        names = self.names[ids]
        decoded = np.array([" ".join(names[a:a + n]) for a, n in zip(begins.tolist(), counts.tolist())] + [""],
                           object)[:-1]
        codes = words.codes
        times = counts[codes]
        flat = ids[np.repeat(begins[codes], times) + run_positions(times)].astype("<u4")
        total = np.concatenate([[0], np.cumsum(times)])
        filled = times > 0
        spans = list(zip(words.starts[:-1].tolist(), words.starts[1:].tolist()))
        return ([flat[total[a]:total[b]] for a, b in spans],
                [" ".join(decoded[codes[a:b][filled[a:b]]]) for a, b in spans])


@lru_cache(maxsize=1)
def pair_tree_encoder(path: str) -> PairTreeEncoder:
    return PairTreeEncoder(path)


def encode_texts(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """doc_id, ids (binary, little-endian unsigned 32-bit) and decoded text; null texts count as empty."""
    return _encoded(docs, folder, False)


def encode_digests(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """doc_id, n_tokens and the SHA-256 digests of what :func:`encode_texts` returns."""
    return _encoded(docs, folder, True)


def _encoded(docs: DataFrame, folder: str | None, digest: bool) -> DataFrame:
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, decoded = pair_tree_encoder(path).encode(batch.column("text"))
        if not digest:
            return pa.record_batch([batch.column("doc_id"), pa.array([i.tobytes() for i in ids], pa.binary()),
                                    pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])
        return pa.record_batch([batch.column("doc_id"), pa.array([len(i) for i in ids], pa.int64()),
                                pa.array([hashlib.sha256(i.tobytes()).hexdigest() for i in ids], pa.string()),
                                pa.array([hashlib.sha256(d.encode()).hexdigest() for d in decoded], pa.string())],
                               ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = ("doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string" if digest
              else "doc_id bigint, ids binary, decoded string")
    return map_texts(docs.select("doc_id", "text"), encode, schema)
