"""Exact n-gram Jaccard join and the groups that its links form.

Texts are sets of word n-grams; two link when their intersection is at least
``threshold`` of their union. Equal sets count as one from the start. Candidates come from
extended prefixes: in hash order, sets that similar must share a known number
``k`` of the n-grams in their first part, two at least. Of the n-grams that a set shares
with any other there, rarest first, all but ``k - 2`` are indexed, so similar sets share two
indexed ones, and n-grams in one set only never leave their task's bucket. Each index list links its sets
to its most typical one and verified links join groups; then only sets in
different groups still need comparing. For those, all n-grams of the sets count, not only
the first part, and only n-grams that several groups hold: most sets then have too few
left to be similar to another, and the rest are looked up by few. Rare n-grams are looked up
alone and frequent ones in combinations of two. Each
set carries a sketch there that bounds its distance to any other from below, so
that only pairs which may be similar leave the lookup and have their sets compared.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.components import connected_components
from cohortflow.llm.words import Words, checkpointed, map_texts, mix, split_words

N_WORDS = 5
PERCENT = 75
FREQUENT = 20_000
BUCKET_TEXTS = 5000
SKETCH = [f"bits_{i}" for i in range(16)]
BEFORE = 4


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the ``n`` words from each position on, and the number of n-grams per text.

    A text with fewer words, but any, has one n-gram of all of them.
    """
    each = words.hashes[words.codes]
    counts = words.counts
    full = np.maximum(counts - n + 1, 0)
    if len(each) < n:
        rolled = np.zeros(0, np.uint64)
    else:
        rolled = np.zeros(len(each) - n + 1, np.uint64)
        for i in range(n):
            rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + each[i:len(each) - n + 1 + i]
        rolled = mix(rolled)
    inside = np.zeros(len(each) + 1, np.int64)
    np.add.at(inside, words.starts[:-1][full > 0], 1)
    np.add.at(inside, (words.starts[:-1] + full)[full > 0], -1)
    hashes = rolled[np.cumsum(inside)[:len(rolled)] > 0]
    short = np.flatnonzero((full == 0) & (counts > 0))
    if len(short):
        begins = np.cumsum(full) - full
        whole = []
        for i in short:
            h = np.uint64(counts[i])
            for x in each[words.starts[i]:words.starts[i + 1]]:
                h = h * np.uint64(0x9E3779B97F4A7C15) + x
            whole.append(h)
        hashes = np.insert(hashes, begins[short], mix(np.array(whole, np.uint64)))
        full = full.copy()
        full[short] = 1
    return hashes, full


def text_sets(texts: pa.Array, n: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Each text's distinct n-grams in hash order, and an id of that set (0 for the empty one)."""
    with np.errstate(over="ignore"):
        hashes, counts = ngram_hashes(split_words(texts, lower=True), n)
        ends = np.cumsum(counts)
        sets = [np.unique(hashes[b - c:b]) for b, c in zip(ends.tolist(), counts.tolist())]
        ids = np.array([s.sum(dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(len(s)) for s in sets],
                       np.uint64)
        return sets, np.where([len(s) > 0 for s in sets], np.maximum(mix(ids), 1), 0).view(np.int64)


def parity_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Per set a row of 64-bit integers whose bits tell if an odd number of n-grams falls on them.

    Two sketches differ in at most as many bits as n-grams are in only one of the two sets.
    """
    width = 64 * len(SKETCH)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    places = np.concatenate([np.zeros(0, np.uint64), *sets]) % np.uint64(width)
    odd = np.bincount(owners * width + places.astype(np.int64), minlength=len(sets) * width) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(sets), len(SKETCH))


def shared_at_least(size: int) -> int:
    """How many n-grams of their prefixes two similar sets share, the smaller one having ``size``.

    Sets of one or two n-grams are similar to equal ones only, and larger ones share at least three.
    """
    return max(2, 1 + size // 6)


def prefix_length(size: int, percent: int) -> int:
    """So many n-grams, in any common order, hold :func:`shared_at_least` common ones."""
    return min(size, size - -(-percent * size // 100) + shared_at_least(size))


def _prefixes(batch: pa.RecordBatch, n: int, percent: int, buckets: int) -> pa.RecordBatch:
    """Prefixes of a slice's different sets, packed by bucket of the n-gram."""
    sets, ids = text_sets(batch.column("text"), n)
    grams, owner, size = [], [], []
    for own, name in zip(sets, ids.tolist()):
        if len(own):
            grams.append(own[:prefix_length(len(own), percent)])
            owner.append(name)
            size.append(len(own))
    names = ["bucket", "grams", "sets", "sizes", "runs"]
    if not grams:
        return pa.record_batch([pa.array([], pa.int64())] + [pa.array([], pa.binary())] * 4, names)
    _, once = np.unique(owner, return_index=True)
    gram = np.concatenate([grams[i] for i in once])
    text = np.repeat(np.arange(len(once)), [len(grams[i]) for i in once])
    bucket = (mix(gram) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    gram, text, bucket = gram[order], text[order], bucket[order]
    name, many = np.array(owner)[once], np.array(size, np.int32)[once]
    edges = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
    rows = []
    for i, j in zip(edges[:-1].tolist(), edges[1:].tolist()):
        first = np.flatnonzero(np.diff(text[i:j], prepend=-1))
        runs = np.diff(np.append(first, j - i)).astype(np.int32)
        held = text[i:j][first]
        rows.append([x.tobytes() for x in (gram[i:j], name[held], many[held], runs)])
    return pa.record_batch([pa.array(bucket[edges[:-1]])] + [pa.array(c, pa.binary()) for c in zip(*rows)], names)


def _shared(table: pa.Table) -> pa.Table:
    """The n-grams of a bucket that more than one set holds, with the number of those sets."""
    gram, name, size, runs = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in
                              (("grams", np.int64), ("sets", np.int64), ("sizes", np.int32), ("runs", np.int32)))
    name, size = np.repeat(name, runs), np.repeat(size, runs)
    order = np.lexsort((name, gram))
    gram, name, size = gram[order], name[order], size[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (name[1:] != name[:-1])
    gram, name, size = gram[new], name[new], size[new]
    first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
    times = np.diff(np.append(first, len(gram)))
    many = np.repeat(times, times)
    keep = many > 1
    return pa.table({"gram": gram[keep], "set": name[keep], "size": size[keep], "times": many[keep].astype(np.int32)})


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar enough."""
    near = (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
    sided = [sets.select(F.col("set").alias(s), F.col("size").alias(f"size_{s}"),
                         F.col("grams").alias(f"grams_{s}")) for s in "ab"]

    def similar(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("grams_a"), batch.column("grams_b")):
                one, two = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.concatenate([one, two])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sided[0], "a").join(sided[1], "b").where(near)
            .select("a", "b", "grams_a", "grams_b").mapInArrow(similar, "a bigint, b bigint"))


def _index(shared: DataFrame, percent: int) -> DataFrame:
    """Per set the n-grams to index, rarest first: all but ``k - 2`` of its shared ones."""
    need = F.greatest(F.lit(2), 1 + F.floor(F.floor(percent * F.col("size") / 100) / 6))
    held = shared.groupBy("set").agg(F.sort_array(F.collect_list(F.struct("times", "gram"))).alias("held"),
                                     F.min("size").alias("size"))
    return (held.where(F.size("held") >= need)
            .select("set", "size", F.slice("held", F.lit(1), (F.size("held") - need + 2).cast("int")).alias("held"))
            .select("set", "size", F.col("held.gram").alias("grams"), F.col("held.times").alias("times")))


def _lists(index: DataFrame) -> DataFrame:
    """A row for each set of each index list, with how widespread the set's n-grams are (``fame``).

    Lists with the very same sets would give the same pairs; of those, one stays. Long texts
    that share hundreds of n-grams so meet once or twice. Frequent n-grams are looked up two by two and all stay.
    """
    fame = F.aggregate("times", F.lit(0.0), lambda total, n: total + n) / F.col("size")
    rows = (index.select("set", "size", fame.alias("fame"), F.explode(F.arrays_zip("grams", "times")).alias("g"))
            .select("set", "size", "fame", F.col("g.grams").alias("gram"), F.col("g.times").alias("times")))
    held = F.struct(F.count("*"), F.sum(F.xxhash64("set").cast("decimal(38,0)")))
    own = F.when(F.max("times") > FREQUENT, F.col("gram"))
    lists = rows.groupBy("gram").agg(held.alias("held"), own.alias("own"))
    return rows.join(lists.groupBy("held", "own").agg(F.min("gram").alias("gram")).select("gram"), "gram", "left_semi")


def _near(percent: int) -> Column:
    """False where the sizes or sketches of sets a and b rule out that they are similar."""
    apart = sum((F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in SKETCH), F.lit(0))
    return ((100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
            & ((100 + percent) * apart <= (100 - percent) * (F.col("size_a") + F.col("size_b"))))


def _stars(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of a set and the hub of each of its index lists, if they may be similar.

    A list has a hub for each band of sizes: the set whose n-grams are in most other sets. Where texts are
    variants of one, that is the original, which is nearer to all of them than they are to each other.
    """
    listed = lists.withColumn("band", F.floor(F.log(F.col("size")) / math.log(100 / percent)))
    hubs = listed.groupBy("gram", "band").agg(F.max(F.struct("fame", "set")).getField("set").alias("a"))
    # A hub also meets the next larger sets, so similar ones on both sides of a band's end come together.
    hubs = hubs.select("gram", "a", F.explode(F.array("band", F.col("band") + 1)).alias("band"))
    pairs = (listed.join(hubs, ["gram", "band"]).where("set <> a")
             .select(F.least("a", "set").alias("a"), F.greatest("a", "set").alias("b")).distinct())
    for s in "ab":
        pairs = pairs.join(sets.select(*(F.col(c).alias(s if c == "set" else f"{c}_{s}")
                                         for c in ("set", "size", *SKETCH))), s)
    return pairs.where(_near(percent)).select("a", "b")


def _open_ngrams(sets: DataFrame, percent: int) -> DataFrame:
    """Per set the n-grams to look it up by, rarest first, and how many of them do if the other set is larger.

    Only n-grams that several groups hold can link two groups. A set with fewer of them than it
    must share with a similar one is left out; of any other, all but that number less two are looked up.
    """

    def spread(batch: pa.RecordBatch) -> pa.RecordBatch:
        held = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column("grams")]
        own = pa.array(np.repeat(np.arange(len(held)), [len(x) for x in held]))
        return pa.record_batch([pa.array(np.concatenate(held)), batch.column("set").take(own),
                                batch.column("group").take(own)], ["gram", "set", "group"])

    holders = Window.partitionBy("gram")
    rows = (map_texts(sets.select("grams", "set", "group"), spread, "gram bigint, set bigint, `group` bigint", "grams")
            .withColumns({"times": F.count("*").over(holders).cast("int"), "lo": F.min("group").over(holders),
                          "hi": F.max("group").over(holders)}).where("lo <> hi"))
    # Similar sets share this much of either one, and of the smaller one more.
    need = F.ceil(percent * F.col("size") / 100)
    need_smaller = F.ceil(2 * percent * F.col("size") / (100 + percent))
    return (rows.groupBy("set").agg(F.sort_array(F.collect_list(F.struct("times", "gram"))).alias("held"))
            .join(sets.drop("grams"), "set").where(F.size("held") >= need)
            .withColumn("n_smaller", F.size("held") - need_smaller + 2)
            .withColumn("held", F.slice("held", F.lit(1), (F.size("held") - need + 2).cast("int"))))


def _across(lists: DataFrame, group_of: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different groups that share a rare n-gram or two frequent ones of those to look up.

    Pairs whose sketches differ in more bits than similar sets have n-grams apart are left out.
    """
    named = lists.select("set", "gram").join(group_of, "set", "left").withColumn("group", F.coalesce("group", "set"))
    open_ = named.groupBy("gram").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo <> hi")
    grouped = named.join(open_.select("gram"), "gram", "left_semi").select("set", "group").distinct()
    return _met(checkpointed(_open_ngrams(sets.join(grouped, "set"), percent)), percent).distinct()


def _met(index: DataFrame, percent: int) -> DataFrame:
    """The pairs that meet under some key of ``index`` and may be similar, nearly always once each.

    Similar sets share most of their keys. All sets have their n-grams in the same order, so the first key that two
    share is the one before which they have nothing in common. Each key carries the few n-grams before
    it, and sets that share one of these have met already.
    """
    def passed(g: Column, at: Column) -> Column:
        earlier = F.slice("held", F.greatest(at - BEFORE, F.lit(0)) + 1, F.least(at, F.lit(BEFORE)))
        return F.struct(g["gram"].alias("gram"), g["times"].alias("times"), earlier["gram"].alias("before"))

    index = index.withColumn("held", F.transform("held", passed))
    own = ["set", "size", "group", *SKETCH]
    rare = (index.select(*own, "n_smaller", F.posexplode("held").alias("at", "g")).where(F.col("g.times") <= FREQUENT)
            .select(*own, F.col("g.gram").alias("key"), (F.col("at") < F.col("n_smaller")).alias("smaller"), "g.before"))
    both_before = F.array_remove(F.concat("one.before", "two.before"), F.col("one.gram"))
    often = (index.withColumn("often", F.filter("held", lambda g: g["times"] > FREQUENT))
             .withColumn("n_rare", F.size("held") - F.size("often"))
             .select(*own, "n_smaller", "n_rare", "often", F.posexplode("often").alias("i", "one"))
             .select(*own, "n_smaller", "n_rare", "i", "one",
                     F.posexplode(F.slice("often", F.col("i") + 2, F.size("often"))).alias("j", "two"))
             .select(*own, F.xxhash64("one.gram", "two.gram").alias("key"),
                     (F.col("n_rare") + F.col("i") + F.col("j") + 1 < F.col("n_smaller")).alias("smaller"),
                     both_before.alias("before")))
    keys = rare.union(often)
    left, right = (keys.select("key", *(F.col(c).alias(f"{c}_{s}") for c in (*own, "smaller", "before"))) for s in "ab")
    ordered = F.struct("size_a", "set_a") < F.struct("size_b", "set_b")
    return (left.where("smaller_a")
            .join(right, (left["key"] == right["key"]) & (F.col("group_a") != F.col("group_b")) & ordered & _near(percent)
                  & ~F.arrays_overlap("before_a", "before_b"))
            .select(F.col("set_a").alias("a"), F.col("set_b").alias("b")))


def link_similar(docs: DataFrame, n: int = N_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs``.

    component_id is the smallest doc_id reachable by links, its own included.
    Null, empty and blank texts have no n-grams and link with nothing. Rows without
    an id take no part: their component is null.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    buckets = max(8, docs.count() // BUCKET_TEXTS)

    def members(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets, ids = text_sets(batch.column("text"), n)
        return pa.record_batch([batch.column("doc_id"), pa.array(ids), pa.array([len(s) for s in sets], pa.int64())],
                               ["doc_id", "set", "n_shingles"])

    members_ = checkpointed(map_texts(docs.select("doc_id", "text"), members, "doc_id bigint, set bigint, n_shingles bigint"))
    packed = map_texts(texts, partial(_prefixes, n=n, percent=percent, buckets=buckets),
                       "bucket bigint, grams binary, sets binary, sizes binary, runs binary")
    shared = packed.groupBy("bucket").applyInArrow(_shared, "gram bigint, set bigint, size int, times int")
    index = checkpointed(_index(shared, percent))

    wanted = index.select("set")
    carriers = members_.join(wanted, "set", "left_semi").groupBy("set").agg(F.min("doc_id").alias("doc_id"))

    def contents(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets, ids = text_sets(batch.column("text"), n)
        return pa.record_batch([pa.array(ids), pa.array([len(s) for s in sets], pa.int64()),
                                pa.array([s.tobytes() for s in sets], pa.binary()),
                                *(pa.array(c) for c in parity_sketches(sets).T)], ["set", "size", "grams", *SKETCH])

    sets = checkpointed(map_texts(texts.join(carriers.select("doc_id"), "doc_id", "left_semi"), contents,
                                  ", ".join(["set bigint, size bigint, grams binary", *(f"{c} bigint" for c in SKETCH)]))
                        .join(wanted, "set", "left_semi").dropDuplicates(["set"]))
    lists = checkpointed(_lists(index))
    links = checkpointed(_verified(checkpointed(_stars(lists, sets, percent)), sets, percent))
    group_of = connected_components(links).withColumnsRenamed({"node": "set", "component": "group"})
    more = _verified(checkpointed(_across(lists, group_of, sets, percent)), sets, percent)
    groups = connected_components(links.union(more)).withColumnsRenamed({"node": "set", "component": "group"})

    named = members_.join(groups, "set", "left").withColumn("group", F.coalesce("group", "set"))
    least = named.where("set <> 0").groupBy("group").agg(F.min("doc_id").alias("least"))
    component: Column = F.when((F.col("set") == 0) | F.col("doc_id").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return named.join(least, "group", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def keep_one_of_each(docs: DataFrame, n: int = N_WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs``, all columns, that are the smallest id of their group of similar texts.

    Rows without an id stay.
    """
    later = link_similar(docs, n, percent).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)
