"""The text operators against brute force, exact round trips and planted cases.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortflow.llm import (context_mixing, fertility, jaccard_join, ordinal_quality, packing, pair_tree_bpe,
                            passages, posting_lists, switch_field, toxic_kernel)

SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, kept string"
ODD = [None, "", " \n\t", "word", "a  b \n c", "don't I'LL <|endoftext|> x", "é́ ΑΣ İ 日本語 123", "x" * 3000]


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


def _docs(spark, texts, langs=None):
    rows = [(i, t, langs[i] if langs else "xx", len(t or ""), "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_pair_tree_matches_the_library(folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ODD + [_prose(1, 300), "Don't stop!!! 12½ <|startoftext|>ok"]
    ids, decoded = pair_tree_bpe.PairTreeEncoder(path).encode(pa.array(texts))
    for text, own, name in zip(texts, ids, decoded):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert own.tolist() == expected
        assert name == library.decode(expected, skip_special_tokens=False)


def test_byte_encoder_matches_the_library(folder):
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ODD + [_prose(2, 300), " lead and trail ", "tab\t next\n\n line", "no  break"]
    ids, counts = packing.ByteEncoder(folder).encode(pa.array(texts))
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert own.tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_packing_fills_bins_without_overlap(spark, folder):
    lengths = np.random.default_rng(3).integers(1, 2049, 3000)
    bins, offsets = packing.pack_lengths(lengths)
    for b in range(bins.max() + 1):
        mine = np.flatnonzero(bins == b)
        mine = mine[np.argsort(offsets[mine])]
        assert offsets[mine].tolist() == (np.cumsum(lengths[mine]) - lengths[mine]).tolist()
        assert lengths[mine].sum() <= 2048
    assert bins.max() + 1 <= 1.03 * lengths.sum() / 2048 + 1
    rows = packing.pack_documents(_docs(spark, ODD + [_prose(4, 3000)]), folder).toPandas()
    assert set(rows.doc_id) == set(range(len(ODD) + 1))
    long = rows[rows.doc_id == len(ODD)].sort_values("piece")
    assert len(long) > 1 and (long.length[1:] == 2048).all()
    assert packing.pack_documents(_docs(spark, ["a"]).limit(0), folder).count() == 0


def _sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("frequent", [3, jaccard_join.FREQUENT])
def test_similar_texts_match_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(jaccard_join, "FREQUENT", frequent)
    base = _prose(5, 200).split()
    texts = [*ODD, "word", "WORD"]
    for k in range(40):
        copy = list(base)
        for i in random.Random(k).sample(range(200), k // 4):
            copy[i] = f"new{k}"
        texts.append(" ".join(copy))
    texts += [_prose(s, 80) for s in range(50, 60)]
    # Pairs of 7 and 8 words, similar only to each other though all share two of their sequences.
    line = _prose(6, 6)
    texts += [f"first{k} {line}{end}" for k in range(30) for end in ("", f" last{k}")]
    sets = [_sets(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = _docs(spark, texts)
    got = {r.doc_id: r for r in jaccard_join.link_similar(docs).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_sketches_never_overstate_how_far_sets_are_apart():
    rng = np.random.default_rng(8)
    pool = rng.integers(0, 2**63, 900).astype(np.uint64)
    sets = [np.zeros(0, np.uint64), *(np.unique(rng.choice(pool, n)) for n in (1, 5, 60, 300, 800, 800))]
    sketches = jaccard_join.parity_sketches(sets)
    for a, one in zip(sets, sketches):
        for b, two in zip(sets, sketches):
            assert sum(int(x).bit_count() for x in (one ^ two).view(np.uint64)) <= len(np.setxor1d(a, b))


def test_repeated_passages_are_found_and_cut(spark):
    shared = _prose(6, 70).split()
    edited = shared[:30] + ["changed"] + shared[31:]
    texts = [" ".join([_prose(7, 60), *shared, _prose(8, 60)]), " ".join([_prose(9, 45), *shared, _prose(10, 30)]),
             " ".join([*edited, _prose(11, 90)]), _prose(12, 150), None, ""]
    docs = _docs(spark, texts)
    found = passages.repeated_passages(docs).cache()
    spans = {(r.doc_id, r.source_id): (r.start, r.end) for r in found.collect()}
    assert spans == {(1, 0): (45, 115), (2, 0): (0, 70)}
    cut = {r.doc_id: r for r in passages.cut_passages(docs, found).collect()}
    assert cut[0].text == texts[0] and cut[3].text == texts[3] and cut[4].text is None
    assert cut[1].text.split() == _prose(9, 45).split() + _prose(10, 30).split()
    assert cut[1].n_chars == len(cut[1].text)


def test_base_scores_and_a_better_model(spark):
    texts = [_prose(s % 30, 40) for s in range(60)] + [None, "", "unseen words here"]
    got = {r.doc_id: r for r in context_mixing.score_texts(_docs(spark, texts), F.col("doc_id") < 62).collect()}
    words = [(t or "").split() + [None] for t in texts]
    counts: dict = {}
    for w in (x for t in words[:62] for x in t):
        counts[w] = counts.get(w, 0) + 1
    n = sum(counts.values())
    for i, own in enumerate(words):
        base = sum(np.log10((counts.get(w, 0) + 1) / (n + len(counts) + 1)) for w in own)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].train_tokens) == (len(own), n)
        assert got[i].score < 0


def test_words_are_foretold_by_the_words_before_them(spark):
    # Every word is equally frequent, and each one has a fixed successor.
    ring = [f"w{i}" for i in np.random.default_rng(5).permutation(40)]
    texts = [" ".join((ring * 2)[s % 40:s % 40 + 30]) for s in range(400)]
    shuffled = " ".join(np.random.default_rng(6).permutation(ring[:30]))
    got = {r.doc_id: r for r in context_mixing.score_texts(
        _docs(spark, [*texts, " ".join(ring[:30]), shuffled]), F.col("doc_id") < 400).collect()}
    assert got[400].base_score == pytest.approx(got[401].base_score)
    assert got[400].score > got[401].score / 3 and got[400].score > got[400].base_score / 3


def test_bytes_after_the_same_ones_are_predicted_once():
    words = pa.array([f"{a}steadily{b}" for a in ("un", "be", "") for b in ("", "ing", "ed", "s")])
    grid = context_mixing.WordBits(words)
    assert len(grid.data) < len("".join(words.to_pylist())) == grid.times.sum() - len(words)
    rng, size = np.random.default_rng(2), context_mixing.TABLE * len(context_mixing.LENGTHS)
    seen = rng.integers(0, 9, size).astype(np.float32)
    shape = (len(context_mixing.LENGTHS), len(context_mixing.LENGTHS) + 1)
    model = context_mixing.ByteModel(np.floor(seen * rng.random(size, np.float32)), seen, np.full(shape, 0.3, np.float32),
                                     np.full(256 * context_mixing.STEPS, 0.5, np.float32))
    alone = [model.log10(words.slice(i, 1))[0] for i in range(len(words))]
    assert np.allclose(model.log10(words), alone)


def test_kernel_tolerates_gaps_and_inserted_letters(spark):
    words = "idiot moron".split()
    texts = [f"{_prose(s, 8)} {words[s % 2] if s % 4 < 2 else 'thing'} {_prose(s + 500, 8)}." for s in range(200)]
    labels = spark.createDataFrame([(s, int(s % 4 < 2)) for s in range(200)], "doc_id bigint, toxic int")
    model = toxic_kernel.train_toxicity(_docs(spark, texts), labels)
    bad = model.score(pa.array(["an idiot", "an i-d-i-o-t", "an i d i o t", "an idxiot", "an 1d1ot"]))
    good = model.score(pa.array([None, "", "a thing", _prose(999, 30)]))
    assert (bad > 0.5).all() and (good < 0.5).all()
    assert set(model.landmarks.words) == {"idiot", "moron"} and all(model.landmarks.maskable)
    assert (model.score(pa.array(["an idi*t", "an idot", "a m*ron", "a mron"])) > 0.5).all()
    assert toxic_kernel.train_toxicity(_docs(spark, texts), labels.limit(0)) is None


def test_letters_may_be_missing_only_where_clean_texts_have_no_such_word(spark):
    # Clean texts say "morn", so only the other insult may lack a letter.
    texts = [f"{_prose(s, 8)} {('idiot moron' if s % 2 else 'a morn')}." for s in range(120)]
    labels = spark.createDataFrame([(s, s % 2) for s in range(120)], "doc_id bigint, toxic int")
    model = toxic_kernel.train_toxicity(_docs(spark, texts), labels)
    assert dict(zip(model.landmarks.words, model.landmarks.maskable)) == {"idiot": True, "moron": False}
    assert model.score(pa.array(["a morn"]))[0] < 0.5


def test_ordered_grades_are_learned(spark):
    texts = [_prose(s, 30) + " $$$" * (10 * (s % 4)) for s in range(240)]
    ratings = spark.createDataFrame([(s, 3 - s % 4) for s in range(200)], "doc_id bigint, quality int")
    docs = _docs(spark, texts)
    model = ordinal_quality.train_quality(docs, ratings)
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    rated = {r.doc_id: r.expected_grade for r in ordinal_quality.rate_quality(docs, model).collect()}
    means = [np.mean([rated[i] for i in range(200, 240) if i % 4 == k]) for k in range(4)]
    assert means == sorted(means, reverse=True) and means[0] - means[3] > 1.5
    assert ordinal_quality.rate_quality(_docs(spark, ODD), model).count() == len(ODD)


def test_languages_in_mixed_text(spark):
    one, two = (lambda s: _prose(s, 30)), (lambda s: _prose(s, 30).translate(str.maketrans("abcdefghij", "klmnopqrst")))
    texts = [(one if s % 2 else two)(s) for s in range(200)]
    model = switch_field.train_languages(_docs(spark, texts, ["a" if s % 2 else "b" for s in range(200)]))
    rows = switch_field.identify_languages(
        _docs(spark, [one(901), two(902), one(903) + " " + one(904) + " " + two(905), None, "123 !"]), model).collect()
    got = {r.doc_id: r for r in rows}
    assert [got[i].lang_pred for i in range(5)] == ["a", "b", "a", "und", "und"]
    assert (got[2].second_lang, got[2].n_switches) == ("b", 1)


def test_forward_backward_matches_plain_recursion():
    rng = np.random.default_rng(0)
    emit, move, starts = rng.random((90, 3)), rng.random((3, 3)), np.array([0, 40, 40, 90])
    got = switch_field.marginals(emit, starts, move)
    for a, b in ((0, 40), (40, 90)):
        ahead, back = [emit[a]], [np.ones(3)]
        for i in range(a + 1, b):
            ahead.append(ahead[-1] @ move * emit[i])
        for i in range(b - 1, a, -1):
            back.append(move @ (emit[i] * back[-1]))
        share = np.array(ahead) * np.array(back[::-1])
        assert np.allclose(got[a:b], share / share.sum(axis=1, keepdims=True))


def test_text_figures(spark, folder):
    line = "one two three four five six seven eight"
    rows = fertility.judge_fertility(_docs(spark, [f"{line}\n{line}\n\nnine # $x", *ODD]), folder).collect()
    first = next(r for r in rows if r.doc_id == 0)
    assert (first.n_words, first.n_symbols, first.n_dup_lines, first.n_repeat_words) == (19, 2, 1, 16)
    assert len(rows) == len(ODD) + 1 and first.base_failed and not first.kept


def test_every_text_is_judged_by_the_nearest_band(spark):
    # 40 texts of one language in one length class, one longer, and a lone text of another language.
    figures = [("a", 10, 4.0, 0.0, 0.9)] * 39 + [("a", 10, 5.0, 0.0, 0.9), ("a", 14, 9.0, 0.0, 0.9), ("b", 10, 1.0, 0.5, 0.1)]
    rows = spark.createDataFrame(figures, "band string, length_class bigint, chars_per_token double, "
                                          "byte_share double, token_entropy double")
    got = {(r.band, r.length_class): r for r in fertility.fit_bands(rows).collect()}
    assert set(got) == {("a", 10), ("a", 14), ("b", 10)}
    assert [got[k].fit_length for k in sorted(got)] == [10, 10, 10]
    assert [got[k].n_band for k in sorted(got)] == [40, 40, 41]
    assert {r.mid_chars_per_token for r in got.values()} == {4.0}
    assert fertility.fit_bands(rows.limit(3)).first().n_band == 3
    assert fertility.fit_bands(rows.limit(0)).count() == 0


def test_odd_text_of_a_rare_length_is_rejected(spark, folder):
    texts = [_prose(s, 60) for s in range(40)] + [_prose(90, 900), "x9$ " * 3 + " ".join(f"{i:x}#|{i * 7919:x}" for i in range(900))]
    kept = {r.doc_id: r.kept for r in fertility.judge_fertility(_docs(spark, texts), folder).collect()}
    assert all(kept[i] for i in range(41)) and not kept[41]


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 8))
    x[:50] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = posting_lists.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).toPandas()
    hits = 0
    for i in range(0, 1500, 20):
        score = x @ x[i]
        score[i] = -np.inf
        hits += len(set(np.argsort(-score, kind="stable")[:20]) & set(got[got.query_id == i].vec_id))
    assert hits >= 0.9 * 75 * 20
    assert set(got.query_id) == set(range(0, 1500, 20)) and got["rank"].max() == 20


def test_all_lists_in_reach_are_read():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(6000, 24))
    graph = posting_lists.fit_centroids(x, float(np.linalg.norm(x, axis=1).max()), 400)
    asked = np.vstack([graph.lift(x[:40], True), graph.points[:1]])
    away = np.linalg.norm(asked[:, None] - graph.points, axis=2)
    expected = away <= 1.3 * away.min(axis=1)[:, None]
    row, at, _ = graph.lists(asked[:40], 1.3, np.full(400, 15))
    assert expected[:40].sum(axis=1).max() > 2 * posting_lists.BEAM
    assert len(row) >= 0.99 * expected[:40].sum() and expected[row, at].all()
    row, at, _ = graph.lists(asked[40:], 1.3, np.full(400, 15), least=21)
    assert len(at) >= 2


def test_passage_of_lines_known_from_elsewhere_is_found(spark):
    lines = [_prose(500 + i, 12) for i in range(200)]
    older = [f"{_prose(1000 + i, 40)} {line} {_prose(2000 + i, 40)}" for i, line in enumerate(lines)]
    whole = [" ".join(lines[i:i + 5]) for i in range(0, 200, 5)]
    texts = older + [f"{_prose(3000 + i, 60)} {p} {_prose(4000 + i, 60)}" for i, p in enumerate(whole * 2)]
    rows = passages.repeated_passages(_docs(spark, texts)).collect()
    found = {r.doc_id for r in rows if r.source_id == r.doc_id - 40 and r.start <= 60 and r.end >= 120}
    assert len(found) >= 38


def test_passages_with_every_tenth_word_changed_are_found(spark):
    rng = random.Random(9)
    whole = [_prose(5000 + i, 80) for i in range(100)]
    edited = [" ".join("changed" if rng.random() < 0.1 else w for w in p.split()) for p in whole]
    texts = [f"{_prose(6000 + i, 60)} {p} {_prose(7000 + i, 60)}" for i, p in enumerate(whole + edited)]
    found = {r.doc_id for r in passages.repeated_passages(_docs(spark, texts)).collect()}
    assert len(found) >= 90


def test_texts_with_too_few_common_sequences_are_never_paired(spark, monkeypatch):
    # Made-up copies of one text, each with every 18th word changed: no two are similar.
    base = _prose(31, 1300).split()
    texts = [" ".join(f"own{i}x{k}" if k % 18 == i else w for k, w in enumerate(base)) for i in range(12)]
    pairs, across = [], jaccard_join._across

    def counted(*args):
        found = across(*args)
        pairs.append(found.count())
        return found

    monkeypatch.setattr(jaccard_join, "_across", counted)
    assert all(r.doc_id == r.component_id for r in jaccard_join.link_similar(_docs(spark, texts)).collect())
    assert pairs == [0]


@pytest.mark.parametrize("frequent", [3, jaccard_join.FREQUENT])
def test_texts_just_too_different_meet_once_though_they_share_many_sequences(spark, monkeypatch, frequent):
    monkeypatch.setattr(jaccard_join, "FREQUENT", frequent)
    texts = []
    for k in range(12):
        copy = _prose(7, 200).split()
        for i in range(3):
            copy[5 + 5 * (3 * k + i)] = f"new{k}"
        texts.append(" ".join(copy))
    met, look_up = [], jaccard_join._met

    def counted(*args):
        pairs = look_up(*args)
        met.append((pairs.count(), pairs.distinct().count()))
        return pairs

    monkeypatch.setattr(jaccard_join, "_met", counted)
    assert all(r.doc_id == r.component_id for r in jaccard_join.link_similar(_docs(spark, texts)).collect())
    (rows, pairs), = met
    assert 0 < pairs <= rows < 2 * pairs


def test_seeds_are_dealt_once_to_find_their_first_text(spark):
    rows = [(7, 2, 5), (7, 1, 9), (7, 1, 4), (8, 3, 0), (8, 3, 1)]
    found = passages._with_first(spark.createDataFrame(rows, "seed bigint, doc_id bigint, at int"), ["at"])
    assert sorted(map(tuple, found.collect())) == [(7, 1, 4, 1, 4), (7, 1, 9, 1, 4), (7, 2, 5, 1, 4)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and plan.count("Window [") == 1
