"""Packing token sequences into bins of fixed length by minimum bin slack.

Each bin starts with the longest piece left; a subset-sum table over the
lengths still available, held as the bits of an integer, then finds the
fullest combination for the rest of the bin, which is taken out.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_right, insort
from functools import cached_property, lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.words import map_texts, run_positions

if TYPE_CHECKING:
    from tokenizers import Tokenizer

CAPACITY = 2048
END_ID = 0
GROUP_DOCS = 20_000
_BLANKS = r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder:
    """Ids of texts under a byte-level vocabulary.

    The vocabulary never joins a character to a blank that follows it, so a
    text is cut before each single space and every distinct cut is encoded once.
    Texts with a space after another blank, or with a special token's name, are encoded whole.
    """

    def __init__(self, folder: str):
        import base64

        import tiktoken

        self.path = os.path.join(folder, "byte_bpe_50k.json")
        with open(self.path, encoding="utf-8") as settings:
            names = [t["content"] for t in json.load(settings)["added_tokens"]]
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.part = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.odd = "|".join([_BLANKS + " ", *(pc_quote(n) for n in names)])

    @cached_property
    def whole(self) -> Tokenizer:
        """The encoder of whole texts, loaded by the first task that meets a text which needs it."""
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_file(self.path)
        encoder.no_truncation()
        encoder.no_padding()
        return encoder

    def _ids(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [self.part.encode_ordinary(p) for p in parts]
        return (np.fromiter((i for x in ids for i in x), np.uint32),
                np.fromiter(map(len, ids), np.int64, len(ids)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and the number of each text's ids."""
        texts = pc.fill_null(texts, "")
        odd = np.flatnonzero(np.asarray(pc.match_substring_regex(texts, self.odd)))
        blank = np.zeros(len(texts), bool)
        blank[odd] = True
        lists = pc.split_pattern(pc.if_else(pa.array(blank), "", texts), " ")
        parts = lists.flatten().dictionary_encode()
        codes, offsets = np.asarray(parts.indices).astype(np.int64), np.asarray(lists.offsets).astype(np.int64)
        first = np.unique(codes[offsets[:-1]])
        vocab = parts.dictionary.to_pylist()
        ids, sizes = self._ids([" " + v for v in vocab] + [vocab[i] for i in first])
        codes[offsets[:-1]] = len(vocab) + np.searchsorted(first, codes[offsets[:-1]])
        begins, times = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
        out = ids[np.repeat(begins, times) + run_positions(times)]
        total = np.concatenate([[0], np.cumsum(times)])
        counts = total[offsets[1:]] - total[offsets[:-1]]
        if len(odd):
            pieces = np.split(out, np.cumsum(counts)[:-1])
            for i in odd.tolist():
                got = self.whole.encode(texts[i].as_py(), add_special_tokens=False).ids
                pieces[i], counts[i] = np.array(got, np.uint32), len(got)
            out = np.concatenate(pieces)
        return out, counts


def pc_quote(text: str) -> str:
    """``text`` as a pattern that matches only itself."""
    return "".join(c if c.isalnum() else "\\" + c for c in text)


@lru_cache(maxsize=1)
def byte_encoder(folder: str) -> ByteEncoder:
    return ByteEncoder(folder)


def pack_lengths(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece; every length is 1 to ``capacity``."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    waiting: dict[int, list[int]] = {}
    for i, n in enumerate(lengths.tolist()):
        waiting.setdefault(n, []).append(i)
    sizes: list[int] = []
    for n in waiting:
        insort(sizes, n)
    bin_ = 0
    while sizes:
        chosen, room = [sizes[-1]], capacity - sizes[-1]
        reach, steps = 1, []
        mask, goal = (1 << room + 1) - 1, 1 << room
        for n in sizes[:bisect_right(sizes, room)][::-1]:
            for _ in range(min(len(waiting[n]) - (n == chosen[0]), room // n)):
                wider = (reach | reach << n) & mask
                if wider == reach:
                    break
                steps.append((n, reach))
                reach = wider
            if reach & goal:
                break
        left = reach.bit_length() - 1
        for n, before in reversed(steps):
            if not before >> left & 1:
                chosen.append(n)
                left -= n
        at = 0
        for n in chosen:
            i = waiting[n].pop()
            bins[i], offsets[i] = bin_, at
            at += n
            if not waiting[n]:
                del waiting[n]
                sizes.remove(n)
        bin_ += 1
    return bins, offsets


def token_pieces(docs: DataFrame, folder: str, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32: each text's ids and an end id, cut to ``capacity``.

    Only texts of more than ``capacity`` ids are cut; their first piece takes the remainder.
    """

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, counts = byte_encoder(folder).encode(batch.column("text"))
        rows, piece, start, length, check = [], [], [], [], []
        at = 0
        for i, n in enumerate(counts.tolist()):
            own = np.append(ids[at:at + n], np.uint32(END_ID)).astype("<u4").tobytes()
            at += n
            cuts = [0, *range((n + 1) % capacity or capacity, n + 1, capacity), n + 1]
            for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                rows.append(i)
                piece.append(k)
                start.append(a)
                length.append(b - a)
                check.append(zlib.crc32(own[4 * a:4 * b]))
        return pa.record_batch([batch.column("doc_id").take(pa.array(rows)), pa.array(piece, pa.int32()),
                                pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                                pa.array(check, pa.int64())],
                               ["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_texts(docs.select("doc_id", "text"), cut,
                     "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(docs: DataFrame, folder: str | None = None, capacity: int = CAPACITY,
                   group_docs: int = GROUP_DOCS) -> DataFrame:
    """Pack every text of ``docs`` into sequences of at most ``capacity`` tokens.

    Adds sequence_id and offset to :func:`token_pieces`. Pieces are dealt at
    random to groups of about ``group_docs`` documents, each packed by one
    task, which costs less than one bin per group. Null and empty texts are one end id.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    groups = max(1, -(-docs.count() // group_docs))
    pieces = token_pieces(docs, folder, capacity).withColumn(
        "bin_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")])
        bins, offsets = pack_lengths(table["length"].to_numpy(), capacity)
        group = table["bin_group"][0].as_py()
        return (table.drop_columns(["bin_group"]).append_column("sequence_id", pa.array(bins * groups + group))
                .append_column("offset", pa.array(offsets)))

    return pieces.groupBy("bin_group").applyInArrow(
        pack, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
              "sequence_id bigint, offset bigint")
