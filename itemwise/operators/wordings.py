"""Items of different studies that are worded nearly alike.

Wordings are compared as sets of words by the share of words they have in common. Equal sets are
compared once, however many items use them. Two sets that are alike enough must share one of
their rarer words, so only sets that meet under such a word are compared: with words ordered from
rare to common, each set is listed under its first words, as many as it may miss plus one. The
sets of a word are compared block by block, by products of tables of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemwise.functions import drop_suffix
from itemwise.operators.catalog import ITEMS_SUFFIX
from itemwise.operators.joins import checkpointed, join_measured, materialize

#: What separates words: white space of any script, and ASCII punctuation.
SEPARATORS = r"[\p{IsWhite_Space}!-/:-@\[-`{-~]+"
#: Sets compared with each other at once, and words looked at at once: both bound a task's memory.
SETS_PER_BLOCK = 2_048
WORDS_AT_ONCE = 512


def word_set(text: Column | str) -> Column:
    """Distinct lower-cased words of a text in alphabetical order."""
    words = F.split(F.lower(text), SEPARATORS)
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: w != "")))


def _needed(size: Column, similarity: float) -> Column:
    """Words that a set of ``size`` must share with any set alike enough."""
    return F.ceil(size * similarity - 1e-9).cast("int")


def _table(sizes: np.ndarray, codes: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """One row per set, with a 1 for each of the sorted codes ``columns`` that it has."""
    rows, at = np.repeat(np.arange(len(sizes)), sizes), np.searchsorted(columns, codes)
    known = columns[np.minimum(at, len(columns) - 1)] == codes
    table = np.zeros((len(sizes), len(columns)), "f4")
    table[rows[known], at[known]] = 1
    return table


def _compare(pair, similarity: float) -> pd.DataFrame:
    """Sets of two blocks that are alike enough and have no rarer word in common than theirs."""
    shared = np.zeros((len(pair.ids_a), len(pair.ids_b)), "f4")
    columns = np.intersect1d(pair.codes_a, pair.codes_b)
    own = int(np.searchsorted(columns, pair.code))
    first = True
    for start, end in ((0, own), (own, len(columns))):
        for at in range(start, end, WORDS_AT_ONCE):
            some = columns[at:min(at + WORDS_AT_ONCE, end)]
            shared += _table(pair.sizes_a, pair.codes_a, some) @ \
                _table(pair.sizes_b, pair.codes_b, some).T
        if end == own:
            first = shared == 0
    # What two sets must share at least; rounding is made up for below.
    share = similarity / (1 + similarity)
    likely = shared >= np.add.outer((pair.sizes_a * share).astype("f4") - np.float32(0.01),
                                    (pair.sizes_b * share).astype("f4"))
    likely &= first
    if pair.part_a == pair.part_b:
        likely &= np.less.outer(pair.ids_a, pair.ids_b)
    a, b = np.nonzero(likely)
    both = shared[a, b].astype("f8")
    found = both / (pair.sizes_a[a] + pair.sizes_b[b] - both)
    kept = found >= similarity
    return pd.DataFrame({"set_a": pair.ids_a[a[kept]], "set_b": pair.ids_b[b[kept]],
                         "similarity": found[kept]})


def similar_sets(sets: DataFrame, similarity: float) -> DataFrame:
    """``set_a, set_b, similarity`` of all pairs of different sets that are alike enough.

    ``sets`` holds distinct, non-empty arrays ``words``, numbered by ``set_id``; each pair comes
    once. The sets of a word are dealt to blocks, and every two blocks are compared at once, so
    common words neither gather their sets in one place nor make a row for every two of them.
    """
    listed = sets.select("set_id", F.explode("words").alias("word"))
    # Codes ascend from the rarest word to the most common one.
    codes = checkpointed(listed.groupBy("word").agg(F.count(F.lit(1)).alias("sets"))
                         .orderBy("sets", "word")
                         .select("word", F.monotonically_increasing_id().alias("code")))
    ordered = checkpointed(join_measured(listed, codes, "word").groupBy("set_id").agg(
        F.array_sort(F.collect_list("code")).alias("codes")))
    size = F.size("codes")
    first = F.slice("codes", 1, size - _needed(size, similarity) + 1)
    entries = ordered.select("set_id", "codes", F.explode(first).alias("code"))
    parts = entries.groupBy("code").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select(
        "code", F.ceil(F.col("sets") / SETS_PER_BLOCK).alias("parts"))
    members = F.collect_list(F.struct("set_id", "codes"))
    blocks = checkpointed(
        join_measured(entries, parts, "code")
        .withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")))
        .groupBy("code", "parts", "part").agg(members.alias("members"))
        .select("code", "parts", "part", F.col("members.set_id").alias("ids"),
                F.transform("members.codes", F.size).alias("sizes"),
                F.flatten("members.codes").alias("codes")))

    def side(letter: str, part_a: Column, part_b: Column) -> DataFrame:
        return blocks.select("code", part_a.alias("part_a"), "*").select(
            "code", "part_a", part_b.alias("part_b"),
            *[F.col(c).alias(f"{c}_{letter}") for c in ("ids", "sizes", "codes")])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                yield _compare(pair, similarity)

    part = F.col("part")
    return side("a", part, F.explode(F.sequence(part, F.col("parts") - 1))).join(
        side("b", F.explode(F.sequence(F.lit(0).cast("long"), part)), part),
        ["code", "part_a", "part_b"]).mapInPandas(
        compare, "set_a long, set_b long, similarity double")


def shared_wordings(item_texts: DataFrame, similarity: float = 0.5) -> DataFrame:
    """Pairs of items of different studies whose wordings share enough of their words.

    Returns ``study_a, item_a, study_b, item_b, similarity``, with the smaller study name first.
    Items with several texts count by their most similar ones. Null texts and texts without
    words match nothing; an empty table gives no rows.
    """
    name = F.lower("items_table")
    texts = checkpointed(item_texts.select(
        F.coalesce(drop_suffix(name, ITEMS_SUFFIX), name).alias("study"), "item",
        word_set("item_text").alias("words")).where(F.size("words") > 0).distinct())
    sets = checkpointed(texts.select("words").distinct()
                        .withColumn("set_id", F.monotonically_increasing_id()))
    users, n_users = materialize(texts.join(sets, "words").select("set_id", "study", "item"))
    pairs = similar_sets(sets, similarity).unionByName(sets.select(
        F.col("set_id").alias("set_a"), F.col("set_id").alias("set_b"),
        F.lit(1.0).alias("similarity")))
    for side in ("a", "b"):
        pairs = join_measured(pairs, users.select(
            F.col("set_id").alias(f"set_{side}"), F.struct("study", "item").alias(side)),
            f"set_{side}", rows=n_users)
    apart = F.when(F.col("set_a") == F.col("set_b"), F.col("a.study") < F.col("b.study")) \
        .otherwise(F.col("a.study") != F.col("b.study"))
    low, high = F.least("a", "b"), F.greatest("a", "b")
    return (pairs.where(apart)
            .groupBy(low["study"].alias("study_a"), low["item"].alias("item_a"),
                     high["study"].alias("study_b"), high["item"].alias("item_b"))
            .agg(F.max("similarity").alias("similarity")))


#: How soon repeated words stop adding to a score, and how much long texts are marked down (BM25).
SATURATION, LENGTH_SHARE = 1.2, 0.75


def search_wordings(item_texts: DataFrame, phrase: str) -> DataFrame:
    """Texts with at least one word of ``phrase``, and their BM25 ``score``.

    Only whole words match, in any order and case; rare words count more. Repeated rows are one
    text. Null texts, a phrase without words and an empty table give no rows.
    """
    wanted = [r for r in item_texts.sparkSession.range(1).select(word_set(F.lit(phrase))).first()[0]]
    words = F.filter(F.split(F.lower("item_text"), SEPARATORS), lambda w: w != "")
    texts = item_texts.distinct().withColumn("_words", words).where(F.size("_words") > 0)

    def uses(word: str) -> Column:
        return F.size(F.filter("_words", lambda w: w == word))

    total, mean, *having = texts.agg(
        F.count(F.lit(1)), F.avg(F.size("_words")),
        *[F.count_if(F.array_contains("_words", word)) for word in wanted]).first()
    score = F.lit(0.0)
    for word, n in zip(wanted, having):
        rarity = F.log(F.lit(1 + (total - n + 0.5) / (n + 0.5)))
        damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.size("_words") / F.lit(mean))
        score += rarity * (SATURATION + 1) * uses(word) / (uses(word) + damping)
    return (texts.where(F.arrays_overlap("_words", F.array(*map(F.lit, wanted)).cast("array<string>")))
            .withColumn("score", score).drop("_words"))
