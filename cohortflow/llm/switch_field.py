"""Languages of the words of a text by a linear-chain conditional random field.

Each word has weights per language for its beginnings and endings, its letter n-grams and, as a
lexicon, the whole word. Transition weights say how likely the language changes from one
word to the next. Forward and backward sums give every word's share of each language, also where a text
changes language midway; a text's language is the one with most of its words.

Sequences are worked through in blocks of words side by side. A first pass
sums up what each block does to any state before it, which links the blocks exactly, so
one long text costs what many short ones do.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.words import map_texts, mix, run_positions, segment_sums, split_words

N_WEIGHTS = 1 << 17
MAX_TEXTS = 2000
MAX_TEXT_WORDS = 200
UNKNOWN = "und"


def word_features(vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight indexes of all words, one word after the other, and how many each has.

    Words are lower-cased and stripped of all but letters. Features: the letters two and three at a time with
    the word's edges, which covers its affixes, and the whole word.
    """
    letters = pc.replace_substring_regex(pc.utf8_lower(vocab), r"\PL+", "")
    sizes = np.asarray(pc.utf8_length(letters)).astype(np.int64)
    width = np.where(sizes > 0, sizes + 2, 0)
    if not width.sum():
        return np.zeros(0, np.int64), width
    text = "".join(f"<{w}>" if w else "" for w in letters.to_pylist())
    points = mix(np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64))
    owner, place = np.repeat(np.arange(len(width)), width), run_positions(width)
    left = width[owner] - place
    step = np.uint64(0x9E3779B97F4A7C15)
    two, three = np.zeros_like(points), np.zeros_like(points)
    two[:-1] = points[:-1] * step + points[1:]
    three[:-2] = two[:-2] * step + points[2:]
    whole = segment_sums(points * mix(place.astype(np.uint64) + np.uint64(9)),
                         np.concatenate([[0], np.cumsum(width)]))[width > 0]
    owners = np.concatenate([owner[left >= 2], owner[left >= 3], np.flatnonzero(width > 0)])
    keys = np.concatenate([two[left >= 2], three[left >= 3] + np.uint64(1), whole + np.uint64(2)])
    order = np.argsort(owners, kind="stable")
    return (mix(keys[order]) % np.uint64(N_WEIGHTS)).astype(np.int64), np.bincount(owners, minlength=len(width))


def marginals(emit: np.ndarray, starts: np.ndarray, move: np.ndarray) -> np.ndarray:
    """The share of each state at each word, given emission factors and the matrix ``move`` of transitions.

    Texts are joined by a matrix of ones, which forgets the state before, and cut into blocks.
    """
    n, k = emit.shape
    size = int(n**0.5) // 4 + 8
    blocks = -(-n // size)
    first = np.zeros(blocks * size, bool)
    first[starts[:-1][np.diff(starts) > 0]] = True
    full = np.ones((blocks * size, k))
    full[:n] = emit
    full, first = full.reshape(blocks, size, k), first.reshape(blocks, size)
    ones = np.ones((k, k))

    def through(state: np.ndarray, t: int) -> np.ndarray:
        moved = state @ move
        fresh = first[:, t]
        if fresh.any():
            moved[fresh] = state[fresh] @ ones
        return moved

    effect = np.tile(np.eye(k), (blocks, 1, 1))
    for t in range(size):
        effect = through(effect, t) * full[:, t, None, :]
        effect /= effect.sum(axis=(1, 2), keepdims=True)
    before, after = np.ones((blocks, k)), np.ones((blocks, k))
    for b in range(1, blocks):
        state = before[b - 1] @ effect[b - 1]
        before[b] = state / state.sum()
    for b in range(blocks - 2, -1, -1):
        state = effect[b + 1] @ after[b + 1]
        after[b] = state / state.sum()
    forward = np.empty_like(full)
    state = before[:, None, :]
    for t in range(size):
        state = through(state, t) * full[:, t, None, :]
        state /= state.sum(axis=2, keepdims=True)
        forward[:, t] = state[:, 0]
    state = after
    for t in range(size - 1, -1, -1):
        forward[:, t] *= state
        state = state * full[:, t]
        back = state @ move.T
        fresh = first[:, t]
        back[fresh] = state[fresh].sum(axis=1, keepdims=True)
        state = back / back.sum(axis=1, keepdims=True)
    out = forward.reshape(-1, k)[:n]
    return out / out.sum(axis=1, keepdims=True)


@dataclass
class LanguageField:
    """Languages, their weights per feature, and the transition factors between them."""

    languages: list[str]
    weights: np.ndarray
    move: np.ndarray

    def emissions(self, vocab: pa.Array) -> np.ndarray:
        """Each distinct word's factor per language; words without letters favour none."""
        index, counts = word_features(vocab)
        starts = np.concatenate([[0], np.cumsum(counts)])
        score = np.stack([segment_sums(self.weights[index, k].astype(np.float64), starts)
                          for k in range(len(self.languages))], axis=1)
        score /= np.sqrt(np.maximum(counts, 1))[:, None]
        return np.exp(np.maximum(score - score.max(axis=1, keepdims=True), -30))

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: the mean share of each language over words with letters, those words, and language changes."""
        words = split_words(texts)
        lettered = np.asarray(pc.match_substring_regex(words.vocab, r"\pL"))[words.codes]
        codes = words.codes[lettered]
        before = np.concatenate([[0], np.cumsum(lettered)])
        starts = before[words.starts]
        count = np.diff(starts)
        if not len(codes):
            return np.zeros((len(texts), len(self.languages))), count, count
        each = marginals(self.emissions(words.vocab)[codes], starts, self.move)
        total = np.stack([segment_sums(each[:, k], starts) for k in range(each.shape[1])], axis=1)
        best = each.argmax(axis=1)
        change = np.concatenate([[False], best[1:] != best[:-1]])
        change[starts[:-1][count > 0]] = False
        return total / np.maximum(count, 1)[:, None], count, segment_sums(change.astype(np.int64), starts)


def train_languages(docs: DataFrame, max_texts: int = MAX_TEXTS, rounds: int = 25) -> LanguageField | None:
    """Learn from the text and lang of at most ``max_texts`` rows of ``docs``, chosen by a hash of the id.

    The first :data:`MAX_TEXT_WORDS` words of a training text carry its language; each word is
    learned on its own and in its place in the sequence. Texts of different languages are put in one
    sequence after another, which is where changes are learned from. Rows without text or lang are left out;
    None if nothing is left.
    """
    rows = (docs.select("doc_id", "text", "lang").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "text")
            .limit(max_texts).select("lang", F.slice(F.split("text", r"[\x20\x09-\x0D]+"), 1, MAX_TEXT_WORDS)
                                     .alias("words")).toArrow())
    languages = sorted(set(rows["lang"].to_pylist()))
    if not languages:
        return None
    words = rows["words"].combine_chunks()
    words = words.chunk(0) if isinstance(words, pa.ChunkedArray) else words
    encoded = words.flatten().dictionary_encode()
    codes = np.asarray(encoded.indices).astype(np.int64)
    label = np.repeat([languages.index(x) for x in rows["lang"].to_pylist()],
                      np.asarray(pc.list_value_length(words)))
    index, counts = word_features(encoded.dictionary)
    use = counts[codes] > 0
    codes, label = codes[use], label[use]
    k, owner = len(languages), np.repeat(np.arange(len(counts)), counts)
    target = np.bincount(codes * k + label, minlength=len(counts) * k).reshape(-1, k)
    pairs = np.bincount(label[:-1] * k + label[1:], minlength=k * k).reshape(k, k) + 0.5
    model = LanguageField(languages, np.zeros((N_WEIGHTS, k)), pairs / pairs.sum(axis=1, keepdims=True))
    square, ends = np.full((N_WEIGHTS, k), 1e-6), np.array([0, len(codes)])
    scale = 1 / np.sqrt(np.maximum(counts, 1))
    for _ in range(rounds if k > 1 else 0):
        factors = model.emissions(encoded.dictionary)
        share = marginals(factors[codes], ends, model.move)
        flat = (factors / factors.sum(axis=1, keepdims=True))[codes]
        got = np.stack([np.bincount(codes, share[:, j] + flat[:, j], len(counts)) for j in range(k)], axis=1)
        miss = (2 * target - got) * scale[:, None] / len(codes)
        slope = np.stack([np.bincount(index, miss[owner, j], N_WEIGHTS) for j in range(k)], axis=1)
        square += slope * slope
        model.weights += 0.5 * slope / np.sqrt(square)
    model.weights = model.weights.astype(np.float32)
    return model


def identify_languages(docs: DataFrame, model: LanguageField | None) -> DataFrame:
    """doc_id, lang_pred, score (share of the text's words), second_lang and n_switches.

    Null texts and texts without a letter are ``und`` with score 0, as is everything without a model.
    """
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(None).cast("string").alias("second_lang"), F.lit(0).cast("bigint").alias("n_switches"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batch: pa.RecordBatch) -> pa.RecordBatch:
        share, count, switches = shared.value.shares(batch.column("text"))
        names = np.array([*shared.value.languages, None], object)
        order = np.argsort(-share, axis=1, kind="stable")
        top, some = share[np.arange(len(share)), order[:, 0]], count > 0
        second = order[:, 1] if share.shape[1] > 1 else np.full(len(share), -1)
        mixed = some & (share[np.arange(len(share)), second] >= 0.1) & (second >= 0)
        return pa.record_batch([batch.column("doc_id"),
                                pa.array(np.where(some, names[order[:, 0]], UNKNOWN), pa.string()),
                                pa.array(np.clip(np.where(some, top, 0.0), 0, 1)),
                                pa.array(np.where(mixed, names[second], None), pa.string()), pa.array(switches)],
                               ["doc_id", "lang_pred", "score", "second_lang", "n_switches"])

    return map_texts(docs.select("doc_id", "text"), identify,
                     "doc_id bigint, lang_pred string, score double, second_lang string, n_switches bigint")
