"""Grouping spelling variants: rare words that are one letter away from a much more common one.

Words one letter apart have nearly the same letters. Numbering repeated letters turns a word into
a set, and one inserted, deleted or replaced letter changes at most two of its members. With
the members dealt to four parts, at least two parts are then equal, so every word is listed under
the sums of each two of its parts (partition and enumerate). A single edit also leaves the first
or the last half of the word as it was, which the signatures include to be rarer. Only words
that share a signature are joined, and their distance is then worked out in full.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemwise.operators.joins import checkpointed

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 5
MIN_COUNT = 3
#: A form must occur so many times as often as its variant.
DOMINANCE = 2

PARTS = 4
#: Members of a set that one edit changes at most.
CHANGED = 2
#: Letters by falling frequency, so that common ones are dealt to different parts.
COMMON = "etaoinshrdlcumwfgypbvkjxqz"
#: Distinct words that a task holds before it passes their counts on.
HELD_WORDS = 500_000


def word_counts(docs: DataFrame, letters: str = LETTERS) -> DataFrame:
    """``word, n``: occurrences of every run of letters in all texts, with A-Z in lower case.

    ``letters`` are ranges below U+0100. Null texts have no words.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs, held = re.compile(f"[{letters}]+"), Counter()

        def passed_on() -> pd.DataFrame:
            lower: Counter = Counter()
            for word, n in held.items():
                # Of the letters, lower() changes only A-Z in bytes.
                lower[word.encode("latin-1").lower().decode("latin-1")] += n
            held.clear()
            return pd.DataFrame({"word": pd.Series(list(lower), dtype=object),
                                 "n": pd.Series(list(lower.values()), dtype="i8")})

        for batch in batches:
            for text in batch["text"]:
                if text:
                    held.update(runs.findall(text))
                if len(held) > HELD_WORDS:
                    yield passed_on()
        yield passed_on()

    return (docs.select("text").mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Whole numbers spread over 64 bits."""
    x = (x.astype("u8") + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, "u8"), np.cumsum(values, dtype="u8")])
    return total[ends] - total[starts]


def signatures(words: list[str]) -> np.ndarray:
    """One row per word; words one edit apart have at least one signature in common."""
    lengths = np.array([len(word) for word in words])
    code = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype("i8")
    ends = np.cumsum(lengths)
    starts = ends - lengths
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(code)) - starts[owner]
    # The set of a word: its letters, repeated ones numbered.
    order = np.lexsort((code, owner))
    letter = code[order]
    first = np.r_[True, (letter[1:] != letter[:-1]) | (owner[1:] != owner[:-1])][:len(letter)]
    run = np.flatnonzero(first)
    repeat = np.arange(len(letter)) - np.repeat(run, np.diff(np.r_[run, len(letter)]))
    rank = np.arange(max(128, int(code.max(initial=0)) + 1))
    rank[[ord(c) for c in COMMON]] = np.arange(len(COMMON))
    part = (rank[letter] + repeat) % PARTS
    member = _mixed(letter << 32 | repeat)
    parts = [_sums(np.where(part == p, member, np.uint64(0)), starts, ends) for p in range(PARTS)]
    # Halves of the word itself and of one with a letter less, from the start and from the end.
    forward = _mixed(code << 32 | place)
    backward = _mixed(code << 32 | (lengths[owner] - 1 - place)) * np.uint64(3)
    halves = []
    for half in (lengths // 2, (lengths - 1) // 2):
        halves += [_sums(forward, starts, starts + half) + _mixed(half),
                   _sums(backward, ends - half, ends) + _mixed(half) * np.uint64(5)]
    out = []
    for kept in combinations(range(PARTS), PARTS - CHANGED):
        shared = sum(_mixed(parts[p] + np.uint64(p)) for p in kept)
        out += [(half ^ shared).view("i8") for half in halves]
    return np.stack(out, axis=1)


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: all pairs exactly one edit apart, in both directions."""

    @F.pandas_udf("array<long>")
    def listed(column: pd.Series) -> pd.Series:
        return pd.Series([np.unique(row) for row in signatures(column.tolist())], dtype=object)

    entries = words.select("word", "n", F.explode(listed("word")).alias("signature"))
    a, b = entries.alias("a"), entries.alias("b")
    met = a.join(b, (F.col("a.signature") == F.col("b.signature"))
                 & (F.col("a.word") < F.col("b.word"))
                 & (F.levenshtein("a.word", "b.word", 1) == 1))
    pairs = met.select(F.col("a.word"), F.col("a.n"), F.col("b.word").alias("near"),
                       F.col("b.n").alias("near_n")).distinct()
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))


def _roots(links: DataFrame) -> DataFrame:
    """``word, root``: where following ``links`` (``word, form``) ends. Each round doubles the way."""
    state = checkpointed(links.select("word", F.col("form").alias("root")))
    while True:
        ahead = state.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = checkpointed(state.join(ahead, "root", "left"))
        state = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further is not null").isEmpty():
            return state


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      dominance: int = DOMINANCE) -> DataFrame:
    """The common form of every word of the texts.

    Returns ``word, form, root, n, n_near, form_n`` for words of at least ``min_letters`` letters
    and ``min_count`` occurrences. ``form`` is the most frequent word one edit away (the
    first by code point on ties) if it occurs at least ``dominance`` times as often, else null;
    ``root`` is where following forms ends. Null and empty texts have no words; an empty table
    gives no rows. Repeated rows count each; other columns than ``text`` are ignored.
    """
    words = checkpointed(word_counts(docs).where(
        (F.length("word") >= min_letters) & (F.col("n") >= min_count)))
    best = near_words(words).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    enough = -F.col("best.less") >= dominance * F.col("n")
    found = checkpointed(best.select(
        "word", "n_near", F.when(enough, F.col("best.near")).alias("form"),
        F.when(enough, -F.col("best.less")).alias("form_n")))
    roots = _roots(found.where("form is not null").select("word", "form"))
    return words.join(found, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
