"""Toxicity by a gap-tolerant string kernel and a support vector machine.

The kernel counts the letter subsequences of length three that two words
share, each gap costing a factor, so "i-d-i-o-t", "idxiot" and "i d i o t"
stay close to "idiot", and so do "idi*t" and "idit". Landmark words are the ones that tell toxic
training texts from clean ones; Nystroem's method turns a word's kernel values with the
landmarks into coordinates. A sentence is described by its best-matching
word for each landmark, and a linear support vector machine learns from
labelled sentences, and from the landmarks with a letter left out. A text is as toxic as its worst sentence.

Words are compared by their letters, lower-cased, after common digit-for-letter
swaps; runs of three or more single-letter words count as one word as well.
Words over 64 letters are compared in windows that overlap by half.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.words import Words, map_texts, run_positions, split_words

ORDER = 3
GAP = 0.8
WINDOW = 64
MAX_CANDIDATES = 5000
MAX_LANDMARKS = 100
MIN_GAIN = 15.0
MIN_TIMES = 10.0
MAX_LABELLED = 8000
SHORTEST_START, LONGEST_START = 4, 12
SHORTEST_MASKED = 5
SWAPS = (("0", "o"), ("1", "i"), ("3", "e"), ("4", "a"), ("5", "s"), ("@", "a"), ("$", "s"))


def plain_letters(words: pa.Array) -> pa.Array:
    """Lower-cased letters of each word, digits and signs between letters read as letters."""
    low = pc.utf8_lower(words)
    odd = np.flatnonzero(np.asarray(pc.match_substring_regex(low, r"\pL[013450@$]+\pL")))
    letters = pc.replace_substring_regex(low, r"\PL+", "")
    if not len(odd):
        return letters
    swapped = low.take(pa.array(odd))
    for sign, letter in SWAPS:
        swapped = pc.replace_substring(swapped, sign, letter)
    mask = np.zeros(len(low), bool)
    mask[odd] = True
    return pc.replace_with_mask(letters, pa.array(mask), pc.replace_substring_regex(swapped, r"\PL+", ""))


def code_points(words: list[str], width: int) -> np.ndarray:
    """Words as rows of code points, filled up with 0."""
    text = "".join(w.ljust(width, "\0") for w in words)
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(words), width)


def subsequence_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The gap-weighted subsequence kernel of each row of ``left`` with each of ``right``, row by row.

    Both are code points filled up with 0; ``right`` has one row, for all, or as many as ``left``.
    """
    n, width = left.shape
    other = right.shape[1]
    inner = np.ones((width + 1, other + 1, n), np.float32)
    total = np.zeros(n, np.float32)
    for level in range(1, ORDER + 1):
        following = np.zeros((width + 1, other + 1, n), np.float32)
        for i in range(1, width + 1):
            run = np.zeros(n, np.float32)
            letter = left[:, i - 1]
            for j in range(1, other + 1):
                same = (letter == right[:, j - 1]) & (letter != 0)
                hit = same * inner[i - 1, j - 1] * np.float32(GAP * GAP)
                if level == ORDER:
                    total += hit
                else:
                    run = GAP * run + hit
                    following[i, j] = GAP * following[i - 1, j] + run
        inner = following
    return total


def letter_sets(words: pa.Array) -> np.ndarray:
    """A 64-bit set of each word's letters."""
    lengths = np.asarray(pc.utf8_length(words)).astype(np.int64)
    sets = np.zeros(len(words), np.uint64)
    if lengths.sum():
        points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        full = lengths > 0
        starts = (np.cumsum(lengths) - lengths)[full]
        sets[full] = np.bitwise_or.reduceat(np.uint64(1) << (points % 61).astype(np.uint64), starts)
    return sets


@dataclass
class Landmarks:
    """Landmark words and the map from kernel values to coordinates."""

    words: list[str]
    maskable: list[bool]

    def __post_init__(self) -> None:
        self.points = [code_points([w], len(w)) for w in self.words]
        self.sets = letter_sets(pa.array(self.words, pa.string()))
        self.norms = np.array([subsequence_kernel(p, p)[0] for p in self.points])
        own = np.array([self._with(code_points(self.words, max(map(len, self.words))), k)
                        for k in range(len(self.words))])
        own /= np.sqrt(np.outer(self.norms, self.norms))
        values, vectors = np.linalg.eigh((own + own.T) / 2)
        kept = values > 1e-3
        self.to_coordinates = (vectors[:, kept] / np.sqrt(values[kept])).astype(np.float32)

    def _may_hold(self, sets: np.ndarray, k: int) -> np.ndarray:
        """Which letter sets lack no letter of landmark ``k``, or one if it may be left out."""
        lacking = self.sets[k] & ~sets
        if self.maskable[k]:
            lacking &= lacking - (lacking > 0)
        return np.flatnonzero(lacking == 0)

    def _with(self, rows: np.ndarray, k: int) -> np.ndarray:
        return subsequence_kernel(rows, self.points[k])

    def similar(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word, landmark, normalised kernel) for words that hold a landmark's letters in order.

        Other letters may stand between them, and one letter of a maskable landmark may be
        missing; other pairs count as dissimilar.
        """
        sets = letter_sets(words)
        found = [self._may_hold(sets, k) for k in range(len(self.words))]
        used = np.unique(np.concatenate(found))
        pieces, piece_of = [], []
        for i, text in zip(used.tolist(), words.take(pa.array(used)).to_pylist()):
            for at in range(0, max(1, len(text) - WINDOW // 2), WINDOW // 2) if len(text) > WINDOW else (0,):
                pieces.append(text[at:at + WINDOW])
                piece_of.append(i)
        lengths, piece_of = np.array([len(x) for x in pieces]), np.array(piece_of, np.int64)
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
        for low, high in ((0, 8), (8, 12), (12, 20), (20, WINDOW)):
            group = np.flatnonzero((lengths > low) & (lengths <= high))
            if not len(group):
                continue
            rows = code_points([pieces[i] for i in group], high)
            asked, norms = sets[piece_of[group]], np.zeros(len(group), np.float32)
            for k in range(len(self.words)):
                some = self._may_hold(asked, k)
                some = some[_in_order(rows[some], self.points[k][0], self.maskable[k])]
                if len(some):
                    new = some[norms[some] == 0]
                    norms[new] = subsequence_kernel(rows[new], rows[new])
                    value = self._with(rows[some], k) / np.sqrt(norms[some] * self.norms[k])
                    out.append((piece_of[group[some]], np.full(len(some), k), value))
        word, mark, value = (np.concatenate(x) for x in zip(*out))
        return word, mark, value


def _in_order(rows: np.ndarray, letters: np.ndarray, one_less: bool = False) -> np.ndarray:
    """Which rows hold ``letters`` in order, with any others between them; ``one_less`` lets one be missing."""
    wanted = np.append(letters, 0xFFFFFFFF)
    whole, less = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    # The most letters that can be behind after each column: with none left out, and with one.
    if one_less:
        less += 1
    for i in range(rows.shape[1]):
        less += one_less & (rows[:, i] == wanted[less])
        whole += rows[:, i] == wanted[whole]
        if one_less:
            less = np.maximum(less, np.minimum(whole + 1, len(letters)))
    return np.maximum(whole, less) == len(letters)


def _joined_runs(words: Words, letters: pa.Array) -> tuple[list[str], np.ndarray]:
    """Runs of three or more single-letter words within a text, joined, and their first positions."""
    single = np.asarray(pc.utf8_length(letters))[words.codes] == 1
    edge = np.zeros(len(single) + 1, bool)
    edge[words.starts] = True
    follows = np.zeros(len(single), bool)
    follows[1:] = single[1:] & single[:-1] & ~edge[1:-1]
    begins = np.flatnonzero(single & ~follows)
    if not len(begins):
        return [], begins
    breaks = np.append(np.flatnonzero(~follows), len(single))
    ends = breaks[np.searchsorted(breaks, begins, side="right")]
    long = ends - begins >= 3
    text = letters.take(pa.array(words.codes)) if long.any() else None
    return ["".join(text[a:b].to_pylist()) for a, b in zip(begins[long], ends[long])], begins[long]


def sentence_matches(texts: pa.Array, landmarks: Landmarks) -> tuple[np.ndarray, np.ndarray]:
    """Best kernel value per landmark of each sentence that has any, and each such sentence's text.

    A sentence ends with a word that ends in ``.``, ``!`` or ``?``, or with its text.
    """
    words = split_words(texts)
    if not len(words.codes):
        return np.zeros((0, len(landmarks.words)), np.float32), np.zeros(0, np.int64)
    letters = plain_letters(words.vocab)
    runs, run_at = _joined_runs(words, letters)
    encoded = pa.concat_arrays([letters, pa.array(runs, pa.string())]).dictionary_encode()
    form = np.asarray(encoded.indices)
    word, mark, value = landmarks.similar(encoded.dictionary)
    codes = np.concatenate([form[:len(letters)][words.codes], form[len(letters):]])
    position = np.concatenate([np.arange(len(words.codes)), run_at])
    stops = np.asarray(pc.match_substring_regex(words.vocab, r"[.!?]$"))[words.codes]
    begins = np.zeros(len(stops) + 1, bool)
    begins[1:] = stops
    begins[words.starts] = True
    sentence = np.cumsum(begins[:-1])
    # Only words near a landmark get a row; the others' is -1.
    near, word = np.unique(word, return_inverse=True)
    dense, row_of = np.zeros((len(near), len(landmarks.words)), np.float32), np.full(len(encoded.dictionary), -1)
    np.maximum.at(dense, (word, mark), value)
    row_of[near] = np.arange(len(near))
    codes = row_of[codes]
    hit = np.flatnonzero(codes >= 0)
    kept, row = np.unique(sentence[position[hit]], return_inverse=True)
    best = np.zeros((len(kept), len(landmarks.words)), np.float32)
    order = np.argsort(row, kind="stable")
    if len(order):
        for some in np.array_split(order, len(order) // 50_000 + 1):
            first = np.flatnonzero(np.diff(row[some], prepend=-1))
            top = np.maximum.reduceat(dense[codes[hit[some]]], first, axis=0)
            best[row[some[first]]] = np.maximum(best[row[some[first]]], top)
    owner = np.zeros(sentence[-1] + 1, np.int64)
    owner[sentence] = words.owners
    return best, owner[kept]


@dataclass
class ToxicModel:
    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Each text's largest sentence margin; without a match, that of no similarity at all."""
        best, owner = sentence_matches(texts, self.landmarks)
        out = np.full(len(texts), self.bias)
        np.maximum.at(out, owner, best @ self.landmarks.to_coordinates @ self.weights + self.bias)
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(-(self.slope * self.margins(texts) + self.offset), -50, 50)))


def fit_svm(x: np.ndarray, y: np.ndarray, used: np.ndarray, steps: int = 100, c: float = 50.0) -> np.ndarray:
    """A linear support vector machine (squared hinge loss, balanced classes) by accelerated descent.

    The last column of ``x`` is 1, its weight the bias. Rows not ``used`` have no say.
    """
    weight = np.where(y > 0, 0.5 / max((used & (y > 0)).sum(), 1), 0.5 / max((used & (y < 0)).sum(), 1)) * c * used
    rate = 1 / (1 + 2 * c * max(np.einsum("ij,ij->i", x, x)[used].mean(), x.shape[1] ** 0.5))
    w = ahead = np.zeros(x.shape[1])
    for t in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead.astype(x.dtype)))
        step = ahead - rate * (np.append(ahead[:-1], 0) - 2 * (weight * slack * y).astype(x.dtype) @ x)
        ahead, w = step + t / (t + 3) * (step - w), step
    return w


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of P(y = 1) along ``x`` by Newton's method, with a small penalty."""
    full, beta = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(full @ beta, -30, 30)))
        slope = full.T @ (p - y) + 0.1 * beta
        beta = beta - np.linalg.solve((full * (p * (1 - p))[:, None]).T @ full + 0.1 * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


def less_one(word: str) -> set[str]:
    """The word with each of its letters but the first left out."""
    return {word[:i] + word[i + 1:] for i in range(1, len(word))}


def choose_landmarks(rows: DataFrame) -> Landmarks | None:
    """Words, or beginnings of words, that most tell toxic from clean rows (text, toxic).

    They have four letters or more; none contains another. All that tell enough are taken, up to
    :data:`MAX_LANDMARKS`, the size of the model, out of the best :data:`MAX_CANDIDATES` of the labelled rows. Those of :data:`SHORTEST_MASKED` letters or more
    are maskable if no word of a clean row begins like them with a letter left out. None if no word tells enough.
    """

    def words_of(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch.column("text"))
        letters = plain_letters(words.vocab)
        sizes = np.asarray(pc.utf8_length(letters))
        starts = pa.concat_arrays([letters.filter(pa.array(sizes == n)) if n == LONGEST_START else
                                   pc.utf8_slice_codeunits(letters.filter(pa.array(sizes >= n)), 0, n)
                                   for n in range(SHORTEST_START, LONGEST_START + 1)]).dictionary_encode()
        origin = np.concatenate([np.flatnonzero(sizes == n if n == LONGEST_START else sizes >= n)
                                 for n in range(SHORTEST_START, LONGEST_START + 1)])
        by_word = np.argsort(origin, kind="stable")
        many = np.bincount(origin, minlength=len(letters))
        own = np.unique(words.owners << 32 | words.codes.astype(np.int64))
        times = many[own & 0xFFFFFFFF]
        first = (np.cumsum(many) - many)[own & 0xFFFFFFFF]
        form = np.asarray(starts.indices)[by_word][np.repeat(first, times) + run_positions(times)]
        own = np.unique(np.repeat(own >> 32, times) << 32 | form.astype(np.int64))
        toxic = np.asarray(batch.column("toxic"))[own >> 32]
        size = len(starts.dictionary)
        return pa.record_batch([starts.dictionary, pa.array(np.bincount(own & 0xFFFFFFFF, toxic, size)),
                                pa.array(np.bincount(own & 0xFFFFFFFF, 1 - toxic, size))],
                               ["word", "toxic", "clean"])

    sums = rows.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    counts = (map_texts(rows, words_of, "word string, toxic double, clean double")
              .groupBy("word")
              .agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")))
    times = ((F.col("t") + 0.5) / (sums[0] + 1)) / ((F.col("c") + 0.5) / (sums[1] + 1))
    gain = F.col("t") * F.log(times)
    top = (counts.where((gain > MIN_GAIN) & (times > MIN_TIMES))
           .orderBy(gain.desc(), F.length("word").desc(), "word").limit(MAX_CANDIDATES).collect())
    chosen: list[str] = []
    for word in (r["word"] for r in top):
        if len(chosen) < MAX_LANDMARKS and not any(word in x or x in word for x in chosen):
            chosen.append(word)
    if not chosen:
        return None
    forms = sorted(set().union(*map(less_one, chosen)))
    usual = {r["word"] for r in counts.where((F.col("c") > 0) & F.col("word").isin(forms)).collect()}
    return Landmarks(chosen, [len(w) >= SHORTEST_MASKED and not less_one(w) & usual for w in chosen])


def masked_forms(landmarks: Landmarks, clean: np.ndarray) -> np.ndarray:
    """Kernel values of landmarks with a letter left out, as sentences of that one word.

    ``clean`` has the best values of clean sentences. Forms that one of them comes as close to are left out.
    """
    forms = [(f, k) for k, w in enumerate(landmarks.words) if landmarks.maskable[k] for f in sorted(less_one(w))]
    rows = np.zeros((len(forms), len(landmarks.words)), np.float32)
    if forms:
        word, mark, value = landmarks.similar(pa.array([f for f, _ in forms]))
        np.maximum.at(rows, (word, mark), value)
    own = np.array([k for _, k in forms], np.int64)
    return rows[rows[np.arange(len(forms)), own] > clean.max(axis=0, initial=0)[own]]


def train_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicModel | None:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) of ``docs``.

    At most ``max_labelled`` labels are used, chosen by a hash of the id. Rows
    with a null id, label or text are left out. Without both labels, None.
    """
    sample = (labels.select("doc_id", F.col("toxic").cast("double").alias("toxic")).dropna()
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = docs.select("doc_id", "text").dropna().join(F.broadcast(sample), "doc_id").persist()
    try:
        if rows.select("toxic").distinct().count() < 2 or not (landmarks := choose_landmarks(rows)):
            return None

        def sentences(batch: pa.RecordBatch) -> pa.RecordBatch:
            best, owner = sentence_matches(batch.column("text"), landmarks)
            none = np.setdiff1d(np.arange(batch.num_rows), owner)
            best = np.vstack([best, np.zeros((len(none), best.shape[1]), np.float32)]).astype(np.float16)
            owner = np.concatenate([owner, none])
            return pa.record_batch([batch.column("doc_id").take(pa.array(owner)),
                                    batch.column("toxic").take(pa.array(owner)),
                                    pa.array([r.tobytes() for r in best], pa.binary())],
                                   ["doc_id", "toxic", "best"])

        got = map_texts(rows, sentences, "doc_id bigint, toxic double, best binary").toArrow()
    finally:
        rows.unpersist()
    toxic, size = got["toxic"].to_numpy() > 0, len(landmarks.words)
    parts = [np.frombuffer(b"".join(c.to_pylist()), np.float16).reshape(-1, size) for c in got["best"].chunks if len(c)]
    _, doc = np.unique(got["doc_id"].to_numpy(), return_inverse=True)
    del got
    ends = np.cumsum([len(p) for p in parts])
    clean = np.max([np.where(toxic[end - len(p):end, None], 0, p).max(axis=0) for p, end in zip(parts, ends)], axis=0)
    parts.append(masked_forms(landmarks, clean[None]))
    n, masked = len(toxic), len(parts[-1])
    x = np.ones((n + masked, landmarks.to_coordinates.shape[1] + 1), np.float32)
    for p, end in zip(parts, [*ends, n + masked]):
        x[end - len(p):end, :-1] = p.astype(np.float32) @ landmarks.to_coordinates
    y, used = np.where(np.append(toxic, np.ones(masked, bool)), 1.0, -1.0), np.ones(n + masked, bool)
    for _ in range(4):
        weights = fit_svm(x, y, used)
        margin = x @ weights.astype(np.float32)
        worst = np.full(doc.max() + 1, -np.inf)
        np.maximum.at(worst, doc, margin[:n])
        used[:n] = ~toxic | (margin[:n] >= worst[doc] - 1e-9)
    label = np.zeros(len(worst))
    label[doc] = toxic
    slope, offset = fit_logistic(np.append(worst, margin[n:]), np.append(label, np.ones(masked)))
    weights, bias = weights[:-1], float(weights[-1])
    return ToxicModel(landmarks, weights, bias, slope, offset)


def score_toxicity(docs: DataFrame, model: ToxicModel | None) -> DataFrame:
    """doc_id and score (0 to 1) of every text; null and empty texts score as texts without a match.

    Without a model every score is 0.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column("doc_id"), pa.array(shared.value.score(batch.column("text")))],
                               ["doc_id", "score"])

    return map_texts(docs.select("doc_id", "text"), score, "doc_id bigint, score double")


def keep_clean(docs: DataFrame, model: ToxicModel | None, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, that score below ``threshold``."""
    if model is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(shared.value.score(batch.column("text")) < threshold))

    return map_texts(docs, keep, docs.schema)
