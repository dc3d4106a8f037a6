"""Similarity join of documents on their word n-grams, with prefix trees.

Two documents link when their sets of distinct n-grams reach a Jaccard similarity. All sets
are ordered the same way, rare n-grams first. Similar sets must then share a certain number of
their first n-grams, so only documents that do are compared:

1. Every document is compared with one leader, with which it shares the most of its first
   n-grams. Groups of near copies are mostly joined by this alone, however large.
2. Documents of different groups that still share enough of their first n-grams are compared.

Where very many documents meet under their first n-grams, such as edited copies of one text, all
of their n-grams are counted. The leader is then the document whose n-grams are the most common,
mostly the original, and the others are joined by a new order that has n-grams of few documents first.
What each edit added then leads its set, so that copies which differ too much no longer meet.

A comparison takes one set and a prefix tree of its candidates' sets: sets that start alike
share a path and its partial overlap, and a branch is left as soon as what remains of it cannot
reach the similarity. No link is missed, and no group of documents has to fit in one task.

N-grams are compared by 48-bit hashes, and documents with equal sets by a 64-bit one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemwise.llm.components import smallest_members
from itemwise.operators.joins import checkpointed

#: The most frequent n-grams, up to this many, are moved to the end of the order. The bound
#: keeps the list small enough to send to every task; it affects speed, not results.
MAX_FREQUENT = 100_000
FREQUENT_FROM = 8
SHARE_OF_SET = 50
#: Bounds the list of hashed ids sent to every task; it affects speed, not results.
ID_SLOTS = 1 << 20
#: Sets are crowded if others meet them more than this many times per n-gram. Counting all of
#: their n-grams then takes fewer rows than the meetings would.
CROWDED = 1.0
#: Most common n-grams of a crowded set by which it finds its leader.
MOST_COMMON = 16
#: Candidates compared with one set in one prefix tree.
TREE_SETS = 256
#: Whole sets that a task holds before it passes them on.
SETS_AT_ONCE = 500

_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, worked out when a word is first met."""

    def __init__(self, max_words: int = 400_000):
        super().__init__()
        self._max_words = max_words

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self._max_words:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


class Shingler:
    """Sorted distinct n-gram hashes of texts. A-Z count as a-z."""

    def __init__(self, words: int):
        self._n, self._hash = words, WordHashes().__getitem__

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "replace").lower().split()
        if not words:
            return np.zeros(0, dtype=np.int64)
        hashes = np.fromiter(map(self._hash, words), dtype=np.uint64, count=len(words))
        size = min(self._n, len(words))
        total = np.full(len(words) - size + 1, size, dtype=np.uint64)
        for k in range(size):
            total = (total ^ hashes[k:len(words) - size + 1 + k]) * _MIX
            total ^= total >> np.uint64(29)
        return np.unique((total >> np.uint64(16)).astype(np.int64))


@cache
def _shingler(words: int) -> Shingler:
    """One per Python worker, so known words are kept from batch to batch."""
    return Shingler(words)


def prefix_length(size: int, percent: int) -> int:
    """How many first n-grams of a set are searched: those that may differ, and some more.

    Of these, two similar sets share at least the smaller of their ``must_share``.
    """
    return size - -(-percent * size // 100) + must_share(size)


def must_share(size: int) -> int:
    """Grows with the set, so that a few n-grams in common do not make long texts candidates."""
    return size // SHARE_OF_SET + 1


def must_share_column(size: Column) -> Column:
    return F.floor(size / SHARE_OF_SET) + 1


def prefix_length_column(size: Column, percent: int) -> Column:
    return F.least(size, size - F.ceil(size * percent / 100) + must_share_column(size))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be similar, by their sizes and the n-grams that no other set has.

    ``a`` and ``b`` are prefixes of the columns ``size``, ``own`` and ``whole``. An n-gram that
    only one set has among its first ones may still be a later one of a set that is not ``whole``.
    """
    def others(one: str, two: str) -> Column:
        return F.col(one + "size") - F.when(F.col(two + "whole"), F.col(one + "own")).otherwise(0)

    most = F.least(others(a, b), others(b, a))
    return 100 * most >= percent * (F.col(a + "size") + F.col(b + "size") - most)


def _share_enough(n: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` that share ``n`` first n-grams can be similar.

    The set whose first n-grams end earlier in the order shares no others of them, so at most
    ``n`` and all its later ones are common to both.
    """
    most = n + F.greatest(a - prefix_length_column(a, percent),
                          b - prefix_length_column(b, percent))
    return 100 * most >= percent * (a + b - most)


def node_of(shingles: np.ndarray) -> int:
    """Equal for equal sets."""
    return xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63)


def pack_set(shingles: np.ndarray) -> bytes:
    return shingles.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpack_set(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 6, 8), dtype=np.uint8)
    out[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return out.view("<i8").ravel()


class PrefixTree:
    """Ordered sets in a tree whose edges hold the runs that the sets below have in common."""

    def __init__(self, sets: list[np.ndarray]):
        self._sets = sets
        order = sorted(range(len(sets)), key=lambda k: sets[k].astype(">i8").tobytes())
        self._root = self._build(order, 0)

    def _build(self, members: list[int], depth: int) -> tuple:
        """``(start, end, members that end here, children, smallest and largest size)``."""
        first, last = self._sets[members[0]], self._sets[members[-1]]
        most = min(len(first), len(last))
        differ = np.flatnonzero(first[depth:most] != last[depth:most])
        end = depth + int(differ[0]) if len(differ) else most
        here = [k for k in members if len(self._sets[k]) == end]
        children, own = [], []
        for k in members[len(here):]:
            if own and self._sets[own[0]][end] != self._sets[k][end]:
                children.append(self._build(own, end))
                own = []
            own.append(k)
        if own:
            children.append(self._build(own, end))
        sizes = [len(self._sets[k]) for k in members]
        return depth, end, here, children, min(sizes), max(sizes), members[0]

    def similar(self, query: np.ndarray, percent: int) -> list[int]:
        """Numbers of the sets whose Jaccard similarity to ``query`` is ``percent`` or more."""
        found, waiting = [], [(self._root, 0)]
        while waiting:
            (start, end, here, children, least, most, any_member), shared = waiting.pop()
            run = self._sets[any_member][start:end]
            at = np.searchsorted(query, run)
            shared += int(np.count_nonzero(query[np.minimum(at, len(query) - 1)] == run))
            # The rest of the query and of the longest set bound what can still be shared.
            rest = len(query) - (int(np.searchsorted(query, run[-1], "right")) if len(run) else 0)
            possible = shared + min(rest, most - end)
            if 100 * possible < percent * (len(query) + max(least, possible) - possible):
                continue
            found += [k for k in here
                      if 100 * shared >= percent * (len(query) + len(self._sets[k]) - shared)]
            waiting += [(child, shared) for child in children]
        return found


def _frequent(docs: DataFrame, words: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams among the first ones by hash, sorted, and their ranks."""
    def first_ones(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingle = _shingler(words)
        for batch in batches:
            sets = map(shingle, batch["text"])
            # Copied, as a slice would keep its whole set in memory.
            parts = [s[:prefix_length(len(s), percent)].copy() for s in sets if len(s)]
            if parts:
                values, counts = np.unique(np.concatenate(parts), return_counts=True)
                yield pd.DataFrame({"shingle": values, "n": counts})

    counted = (docs.select("text").mapInPandas(first_ones, "shingle long, n long")
               .groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT_FROM))
    rows = counted.orderBy(F.desc("n"), "shingle").limit(MAX_FREQUENT).toPandas()
    shingles, counts = rows["shingle"].to_numpy("i8"), rows["n"].to_numpy("i8")
    order = np.argsort(shingles)
    return shingles[order], counts[order]


def _with_prefixes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, size, node, rare, often`` per document: set size, set identity, first n-grams.

    Those in the list of frequent n-grams are kept apart from the others.
    """
    frequent, counts = _frequent(docs, words, percent)

    @F.pandas_udf("struct<size:long,node:long,rare:array<long>,often:array<long>>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        shingle, rows = _shingler(words), []
        for text in texts:
            own = shingle(text)
            if not len(own):
                rows.append((0, None, None, None))
                continue
            often = np.zeros(len(own), dtype=np.int64)
            if len(frequent):
                at = np.searchsorted(frequent, own) % len(frequent)
                often = np.where(frequent[at] == own, counts[at], 0)
            order = np.argsort(often, kind="stable")  # ties stay in the order of the hashes
            first = order[:prefix_length(len(own), percent)]
            known = int(np.searchsorted(often[first], 1))
            rows.append((len(own), node_of(own), own[first[:known]], own[first[known:]]))
        out = pd.DataFrame(rows, columns=["size", "node", "rare", "often"])
        return out.assign(node=pd.array([row[1] for row in rows], dtype="Int64"))

    return docs.select("doc_id", describe("text").alias("d")).select("doc_id", "d.*")


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``a, b`` of ``pairs`` whose sets are similar.

    The candidates of one ``a`` are dealt into trees of about ``TREE_SETS``, so one document with
    very many candidates is compared by many tasks.
    """
    trees = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / TREE_SETS).alias("trees"))
    candidates = pairs.join(trees, "a").select(
        "a", F.pmod(F.xxhash64("b"), "trees").alias("tree"), F.lit(False).alias("is_query"),
        F.col("b").alias("node"))
    queries = trees.select(
        "a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1)).alias("tree"),
        F.lit(True).alias("is_query"), F.col("a").alias("node"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for (a, _), query, members, packed in _groups(batches):
            tree = PrefixTree([unpack_set(p) for p in packed])
            found = tree.similar(unpack_set(query), percent)
            if found:
                yield pd.DataFrame({"a": a, "b": [members[k] for k in found]})

    return (candidates.unionByName(queries).join(sets, "node")
            .select("a", "tree", "is_query", "node", "packed").repartition("a", "tree")
            .sortWithinPartitions("a", "tree", F.desc("is_query"), "node")
            .mapInPandas(search, "a long, b long"))


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """``key, query, members, their sets`` from rows sorted by key with the query first."""
    key, query, members, packed = None, None, [], []
    for batch in batches:
        for a, tree, is_query, b, data in batch.itertuples(index=False):
            if is_query:
                if members:
                    yield key, query, members, packed
                key, query, members, packed = (a, tree), data, [], []
            else:
                members.append(b)
                packed.append(data)
    if members:
        yield key, query, members, packed


def pack_texts(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    """``node, packed`` of ``node, text``, at most ``SETS_AT_ONCE`` at a time."""
    shingle = _shingler(words)
    for batch in batches:
        for k in range(0, len(batch), SETS_AT_ONCE):
            part = batch.iloc[k:k + SETS_AT_ONCE]
            # Of rows that share an id, only those with the set looked for count.
            own = [(node, pack_set(s)) for node, s in zip(
                part["node"], map(shingle, part["text"])) if node_of(s) == node]
            yield pd.DataFrame(own, columns=["node", "packed"])


def _packed_sets(docs: DataFrame, chosen: DataFrame, words: int) -> DataFrame:
    """``node, packed`` of the ``chosen`` documents (``doc_id, node``)."""
    # Most texts that are not chosen are left out before the shuffle, by a hash of their id.
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS)).alias("slot")
    slots = chosen.select(slot).distinct()
    likely = docs.select("doc_id", "text", slot).join(F.broadcast(slots), "slot", "left_semi")
    return (likely.join(chosen, "doc_id").select("node", "text")
            .mapInPandas(lambda batches: pack_texts(batches, words), "node long, packed binary"))


def _shared(usable: DataFrame) -> DataFrame:
    """``node, size, shingle`` of the ``rare`` n-grams that several sets have.

    Equal sets become one row first: however many copies a text has, they are not gathered.
    """
    same = Window.partitionBy("shingle")
    return (usable.select("node", "size", F.explode("rare").alias("shingle")).distinct()
            .withColumn("other", F.min("node").over(same) < F.max("node").over(same))
            .where("other").drop("other"))


def _crowded_entries(common: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rarest and the most common n-grams of crowded sets, of those that several of them have.

    Others meet a set under its first n-grams. Those that aren't crowded bring no more rows to
    any join than they have n-grams. Returns ``node, size, rank, shingle, at, last``: places
    from the rare and from the common end, and how common all n-grams of the set are.
    """
    met = common.groupBy("shingle").agg(F.count(F.lit(1)).alias("met"))
    crowded = (common.join(met, "shingle").groupBy("node", "size").agg(F.sum("met").alias("met"))
               .where(F.col("met") > F.col("size") * CROWDED))

    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for node, size, packed in batch.itertuples(index=False):
                yield pd.DataFrame({"node": node, "size": size, "shingle": unpack_set(packed)})

    chosen = checkpointed(crowded.select("node", "size"))
    listed = (sets.join(chosen, "node").select("node", "size", "packed")
              .mapInPandas(unpacked, "node long, size long, shingle long"))
    counts = listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    one = Window.partitionBy("node")  # as many rows as the text has n-grams
    # N-grams of a single set come first of all, but nothing can meet under them.
    alone = F.col("size") - F.count(F.lit(1)).over(one)
    rarest = F.row_number().over(one.orderBy("n", "shingle"))
    return checkpointed(listed.join(counts, "shingle").select(
        "node", "size", "shingle", (F.sum("n").over(one) / F.col("size")).alias("rank"),
        (alone + rarest).alias("at"), (F.col("size") - alone - rarest).alias("last"))
        .where((F.col("at") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1)
               | (F.col("last") < MOST_COMMON)))


def _central(entries: DataFrame) -> DataFrame:
    """``a, b``: for every crowded set ``b``, the one to compare it with first.

    Of the sets that have an n-gram, the one whose n-grams are in the most sets stands for it.
    """
    ranked = entries.where(F.col("last") < MOST_COMMON).select("node", "shingle", "rank")
    leaders = ranked.groupBy("shingle").agg(F.max(F.struct("rank", "node")).alias("a"))
    return (ranked.join(leaders, "shingle").where(F.col("node") != F.col("a.node"))
            .groupBy("node", F.col("a.node").alias("a")).agg(F.count(F.lit(1)).alias("n"))
            .groupBy("node").agg(F.max_by("a", F.struct("n", "a")).alias("a"))
            .select("a", F.col("node").alias("b")))


def _open_pairs(grouped: DataFrame, crowded: DataFrame, percent: int) -> DataFrame:
    """``a, b``: sets of different groups that may be similar, unless both are ``crowded``."""
    several = (grouped.groupBy("shingle").agg(F.min("group").alias("g"), F.max("group").alias("h"))
               .where("g < h").select("shingle"))
    left = checkpointed(grouped.join(several, "shingle", "left_semi")
                        .join(crowded.withColumn("crowded", F.lit(True)), "node", "left")
                        .withColumn("crowded", F.coalesce("crowded", F.lit(False))))
    right = left.select("shingle", F.struct("node", "size", "own", "whole", "group", "crowded")
                        .alias("b"))
    return (left.where("not crowded").join(right, "shingle")
            .where((F.col("group") != F.col("b.group"))
                   & (F.col("b.crowded") | (F.col("node") < F.col("b.node")))
                   & _may_link("", "b.", percent))
            .groupBy(F.col("node").alias("a"), F.col("b.node").alias("b"), "size",
                     F.col("b.size").alias("size_b"))
            .agg(F.count(F.lit(1)).alias("n"))
            .where(_share_enough(F.col("n"), F.col("size"), F.col("size_b"), percent))
            .select("a", "b"))


def _crowded_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """``a, b`` of the crowded sets of different groups that meet under their rarest n-grams.

    Of two similar sets, the smaller has one of those both have among its first few, as many as
    it may miss of an equally large set plus one, and the larger among those it may miss of a
    smaller one plus one.
    """
    size, at = F.col("size"), F.col("at")
    first = entries.where(at <= size - F.ceil(size * percent / 100) + 1)
    equal = size - F.ceil(size * 2 * percent / (100 + percent) - 1e-6) + 1
    large = first.select("shingle", F.struct("size", "node", "group", "at").alias("b"))
    reach = 1 + F.least(size - at, F.col("b.size") - F.col("b.at"))
    return (first.where(at <= equal).join(large, "shingle")
            .where((F.struct("size", "node") < F.struct("b.size", "b.node"))
                   & (F.col("group") != F.col("b.group"))
                   & (100 * size >= percent * F.col("b.size"))
                   & ((100 + percent) * reach >= percent * (size + F.col("b.size"))))
            .select(F.col("node").alias("a"), F.col("b.node").alias("b")).distinct())


def link_documents(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    ``component_id`` is the smallest id reachable over links. A text of fewer than ``words``
    words is one n-gram; null, empty and wordless texts link with nothing. Repeated rows get
    equal results; rows without an id are linked with nothing and have no component.
    """
    described = checkpointed(_with_prefixes(docs, words, percent))
    usable = described.where("size > 0 and doc_id is not null")
    # One row per set and n-gram that another set has among its first ones, too; frequent ones are
    # known to be. Sets that share fewer with all others together than a similar one would are
    # linked with nothing.
    common = (_shared(usable).withColumn("often", F.lit(False))
              .unionByName(usable.select("node", "size", F.explode("often").alias("shingle"),
                                         F.lit(True).alias("often")).distinct()))
    least = must_share_column(F.floor(F.col("size") * percent / 100))
    # Sets whose first n-grams reach the frequent ones have all their rare ones among the first.
    facts = common.groupBy("node", "size").agg(
        F.count(F.lit(1)).alias("n"), F.max("often").alias("whole")).where(
            F.col("n") >= least).select(
                "node", "whole",
                (prefix_length_column(F.col("size"), percent) - F.col("n")).alias("own"))
    common = checkpointed(common.drop("often").join(facts, "node"))

    # The set with the fewest n-grams of its own leads: in a group of edited copies, the original.
    leaders = common.groupBy("shingle").agg(F.max(F.struct(
        (-F.col("own") / F.col("size")).alias("rank"), "node", "size", "own", "whole")).alias("a"))
    tries = (common.join(leaders, "shingle")
             .where((F.col("node") != F.col("a.node")) & _may_link("", "a.", percent))
             .groupBy("node", "size", F.col("a.node").alias("a"), F.col("a.size").alias("size_a"))
             .agg(F.count(F.lit(1)).alias("n"))
             .where(_share_enough(F.col("n"), F.col("size"), F.col("size_a"), percent))
             .groupBy("node").agg(F.max_by("a", F.struct("n", "a")).alias("a")))
    chosen = (usable.select("doc_id", "node")
              .join(common.select("node").distinct(), "node", "left_semi")
              .groupBy("node").agg(F.min("doc_id").alias("doc_id")))
    sets = checkpointed(_packed_sets(docs, checkpointed(chosen), words))
    entries = _crowded_entries(common, sets, percent)
    crowded = entries.select("node").distinct()
    tries = tries.join(crowded, "node", "left_anti").select("a", F.col("node").alias("b"))
    links = checkpointed(_compare(tries.unionByName(_central(entries)), sets, percent))
    groups = smallest_members(links)
    pairs = checkpointed(_open_pairs(_with_group(common, groups), crowded, percent).unionByName(
        _crowded_pairs(_with_group(entries, groups), percent)))
    if pairs.head(1):
        groups = smallest_members(links.unionByName(_compare(pairs, sets, percent)))

    members = _with_group(usable.select("doc_id", "node"), groups)
    smallest = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    by_node = (members.select("node", "group").distinct().join(smallest, "group")
               .select("node", "component_id"))
    return (described.select("doc_id", F.col("size").alias("n_shingles"), "node")
            .join(by_node, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(
                "component_id", "doc_id")).alias("component_id")))


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return (rows.join(groups, "node", "left")
            .withColumn("group", F.coalesce("root", "node")).drop("root"))


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of each linked group, with all its columns.

    Rows that repeat an id count as one document; rows without an id all stay.
    """
    first = link_documents(docs, words, percent).where("doc_id = component_id").select("doc_id")
    kept = docs.join(first.distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where(F.col("doc_id").isNull()))
