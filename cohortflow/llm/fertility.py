"""Quality rules from how a public tokenizer takes a text apart.

Three figures describe a text: characters per token, the share of tokens that
are single raw bytes, and the entropy of its tokens relative to the largest
possible one for their number. Ordinary prose of one language keeps to narrow bands of each,
which depend on the text's length; the bands are the median of all texts of
the language and length class, give or take a multiple of the median distance
from it. Without a language the text's main script takes its place.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.words import Words, checkpointed, map_texts, mix, segment_sums, split_words

SYMBOLS = r"[#*$%&|<>]"
SPAN = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SPREADS = 6.0
MIN_HALF_WIDTH = {"chars_per_token": 0.15, "byte_share": 0.05, "token_entropy": 0.07}
MIN_BAND_TEXTS = 30
MAX_SENT_BANDS = 100_000
SCRIPTS = (("latin", r"\p{Latin}"), ("cyrillic", r"\p{Cyrillic}"), ("greek", r"\p{Greek}"),
           ("arabic", r"\p{Arabic}"), ("hebrew", r"\p{Hebrew}"), ("devanagari", r"\p{Devanagari}"),
           ("han", r"\p{Han}"), ("kana", r"[\p{Hiragana}\p{Katakana}]"), ("hangul", r"\p{Hangul}"))


@lru_cache(maxsize=1)
def piece_model(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def repeated_words(words: Words, span: int = SPAN) -> np.ndarray:
    """Per text, the words inside windows of ``span`` words that the text has twice or more."""
    each, n = words.hashes[words.codes], len(words.codes) - span + 1
    if n <= 0:
        return np.zeros(len(words.counts), np.int64)
    key = np.zeros(n, np.uint64)
    for i in range(span):
        key = key * np.uint64(0x9E3779B97F4A7C15) + each[i:i + n]
    owner = words.owners
    key = mix(key + mix(owner[:n].astype(np.uint64)))
    whole = np.flatnonzero(owner[:n] == owner[span - 1:])
    key = key[whole]
    ordered = np.sort(key)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(words.counts), np.int64)
    at = np.minimum(np.searchsorted(twice, key), len(twice) - 1)
    begins = whole[twice[at] == key]
    inside = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(inside, begins, 1)
    np.add.at(inside, begins + span, -1)
    return segment_sums((np.cumsum(inside)[:-1] > 0).astype(np.int64), words.starts)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines = lists.flatten().dictionary_encode()
    offsets = np.asarray(lists.offsets).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    codes = np.asarray(lines.indices).astype(np.int64)
    worded = np.asarray(pc.match_substring_regex(lines.dictionary, r"[^\x20\x09-\x0D]"))[codes]
    own = np.unique(owner[worded] << 32 | codes[worded])
    return np.bincount(owner[worded], minlength=len(texts)) - np.bincount(own >> 32, minlength=len(texts))


def token_figures(words: Words, model: sentencepiece.SentencePieceProcessor) -> tuple[np.ndarray, ...]:
    """Per text: tokens, tokens that are raw bytes, and the entropy of the tokens in bits."""
    ids = model.encode(words.vocab.to_pylist(), num_threads=1)
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))
    is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
    begins = np.concatenate([[0], np.cumsum(sizes)])
    raw = segment_sums(segment_sums(is_byte[flat].astype(np.int64), begins)[words.codes], words.starts)
    times = sizes[words.codes]
    n = segment_sums(times, words.starts)
    narrow = np.min_scalar_type(len(n) * len(is_byte))
    shift = begins[:-1][words.codes] - (np.cumsum(times) - times)
    pairs = flat[np.repeat(shift, times) + np.arange(times.sum())].astype(narrow)
    pairs += np.repeat((np.arange(len(n)) * len(is_byte)).astype(narrow), n)
    pairs.sort()
    first = np.flatnonzero(np.append(len(pairs) > 0, pairs[1:] != pairs[:-1]))
    count = np.diff(np.append(first, len(pairs)))
    owner = pairs[first].astype(np.int64) // len(is_byte)
    share = count / np.maximum(n, 1)[owner]
    return n, raw, np.bincount(owner, -share * np.log2(share), len(n))


def text_figures(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Word, line and token figures of every text; a null text has no words."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def figures(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pc.fill_null(batch.column("text"), "")
        words = split_words(texts)
        chars = segment_sums(np.asarray(pc.utf8_length(words.vocab)).astype(np.int64)[words.codes], words.starts)
        signs = np.asarray(pc.count_substring_regex(words.vocab, SYMBOLS)).astype(np.int64)
        n, raw, entropy = token_figures(words, piece_model(path))
        letters = np.stack([segment_sums(np.asarray(pc.count_substring_regex(words.vocab, s)).astype(np.int64)
                                         [words.codes], words.starts) for _, s in SCRIPTS])
        names = np.array([name for name, _ in SCRIPTS] + ["none"])
        script = names[np.where(letters.max(axis=0) > 0, letters.argmax(axis=0), len(SCRIPTS))]
        some = np.maximum(n, 1)
        return pa.record_batch(
            [batch.column("doc_id"), batch.column("lang"), pa.array(script.tolist(), pa.string()),
             pa.array(words.counts), pa.array(chars), pa.array(segment_sums(signs[words.codes], words.starts)),
             pa.array(repeated_lines(texts)), pa.array(repeated_words(words)), pa.array(n),
             pa.array(chars / some), pa.array(raw / some), pa.array(entropy / np.log2(np.maximum(n, 2)))],
            ["doc_id", "lang", "script", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "n_tokens", "chars_per_token", "byte_share", "token_entropy"])

    return map_texts(docs.select("doc_id", "text", "lang"), figures,
                     "doc_id bigint, lang string, script string, n_words bigint, word_chars bigint, n_symbols bigint, "
                     "n_dup_lines bigint, n_repeat_words bigint, n_tokens bigint, chars_per_token double, "
                     "byte_share double, token_entropy double")


def _scopes(rows: DataFrame) -> DataFrame:
    """Every row four times: for its own class, its band, its length class in all bands, and all texts."""
    both = [F.struct(b.alias("of_band"), c.alias("of_length"))
            for b in (F.col("band"), F.lit(None).cast("string")) for c in (F.col("length_class"), F.lit(None).cast("long"))]
    return rows.withColumn("scope", F.explode(F.array(*both))).select("*", "scope.*").drop("scope")


def _small(df: DataFrame) -> DataFrame:
    """``df``, stored, with leave to send it to every task if it has few rows."""
    df = checkpointed(df)
    return F.broadcast(df) if df.count() <= MAX_SENT_BANDS else df


def fit_bands(judged: DataFrame) -> DataFrame:
    """Median and median distance from it of every figure, for every class that ``judged`` has.

    A class of fewer than :data:`MIN_BAND_TEXTS` texts takes the figures of the nearest length class
    of its band that has as many, then those of the whole band, then of the nearest length class
    over all bands, and at last those of all texts.
    """
    rows = judged.select("band", "length_class", *MIN_HALF_WIDTH)
    scoped, keys = _scopes(rows), ["of_band", "of_length"]
    middle = _small(scoped.groupBy(*keys).agg(F.count("*").alias("n_band"), *[
        F.percentile_approx(c, 0.5, 1000).alias(f"mid_{c}") for c in MIN_HALF_WIDTH]))
    renamed = middle.withColumnsRenamed({"of_band": "mid_band", "of_length": "mid_length"})
    same = F.col("of_band").eqNullSafe(F.col("mid_band")) & F.col("of_length").eqNullSafe(F.col("mid_length"))
    fitted = scoped.join(renamed, same).groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in middle.columns if c not in keys],
        *[F.percentile_approx(F.abs(F.col(c) - F.col(f"mid_{c}")), 0.5, 1000).alias(f"spread_{c}")
          for c in MIN_HALF_WIDTH])
    usable = fitted.where((F.col("n_band") >= MIN_BAND_TEXTS) | (F.col("of_band").isNull() & F.col("of_length").isNull()))
    figures = F.struct(F.col("of_length").alias("fit_length"), *[c for c in fitted.columns if c not in keys])
    asked = (rows.select("band", "length_class").distinct()
             .withColumn("ask_band", F.explode(F.array("band", F.lit(None).cast("string")))))
    nearness = F.struct(F.col("of_band").isNull(), F.col("of_length").isNull(),
                        F.abs(F.col("of_length") - F.col("length_class")), F.col("of_length"))
    return _small(asked.join(usable, F.col("ask_band").eqNullSafe(F.col("of_band")))
                  .groupBy("band", "length_class").agg(F.min_by(figures, nearness).alias("fit"))
                  .select("band", "length_class", "fit.*"))


def judge_fertility(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """:func:`text_figures` with base_failed, and kept: whether the text passes every rule.

    base_failed marks texts under :data:`MIN_WORDS` words, or with over
    :data:`MAX_REPEAT_PERCENT` % of their words repeated. The others must lie in their bands
    (:func:`fit_bands`), which reach twice as far towards high entropy, where short varied texts lie.
    Entropy is relative to the logarithm of the length. A text longer than those its band was taken from
    need not have more bits of entropy than they, nor a shorter one fewer.
    """
    base = ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    rows = checkpointed(text_figures(docs, folder).withColumn("base_failed", base)
                        .withColumn("band", F.coalesce("lang", "script"))
                        .withColumn("length_class", F.floor(2 * F.log2(F.col("n_tokens") + 1))))
    inside, drift = F.lit(True), F.coalesce(F.col("fit_length") / F.col("length_class"), F.lit(1.0))
    for c, least in MIN_HALF_WIDTH.items():
        floor = F.lit(least) if c == "byte_share" else least * F.col(f"mid_{c}")
        half = F.greatest(SPREADS * F.col(f"spread_{c}"), floor)
        low, high = F.col(f"mid_{c}") - half, F.col(f"mid_{c}") + half
        if c == "token_entropy":
            low = F.col(f"mid_{c}") * F.least(drift, F.lit(1.0)) - half
            high = F.col(f"mid_{c}") * F.greatest(drift, F.lit(1.0)) + half * 2
        inside = inside & F.col(c).between(low, high)
    return (rows.join(fit_bands(rows.where("not base_failed")), ["band", "length_class"], "left")
            .withColumn("kept", F.coalesce(~F.col("base_failed") & inside, F.lit(False)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "script", "n_tokens", "chars_per_token", "byte_share", "token_entropy"))
