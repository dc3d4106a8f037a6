"""Document fingerprints from prefix polynomial hashes.

A text's prefix hashes answer whether any two spans are equal in constant time, and the
longest common extension of two positions by binary search. A fingerprint keeps the hashes
of a few prefixes and suffixes, and of the prefixes that end at cuts chosen by the text around
them. Two fingerprints alone then tell how much two texts share at their start and end and in
equal spans between cuts, wherever these stand.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIMES = (2_147_483_647, 2_147_483_629)
BASE = 1_000_003
#: A fingerprint holds at most this many prefixes and as many suffixes.
POINTS = 32
#: Code points that decide on a cut; shorter spans do not count as shared.
WINDOW = 16
#: Mean size of the texts that one task compares.
RANGE_BYTES = 128 << 20


class _Powers:
    """Powers of a base modulo a prime, extended as longer texts come."""

    def __init__(self, prime: int, base: int = BASE):
        self._prime, self._base, self._known = prime, base, np.ones(1, dtype=np.int64)

    def upto(self, n: int) -> np.ndarray:
        while len(self._known) < n:
            step = pow(self._base, len(self._known), self._prime)
            self._known = np.concatenate([self._known, self._known * step % self._prime])
        return self._known[:n]


_POWERS = [_Powers(prime) for prime in PRIMES]
_INVERSE = _Powers(PRIMES[0], pow(BASE, -1, PRIMES[0]))


class PrefixHashes:
    """``hashes[k][i]``: hash of the first ``i`` code points modulo the k-th prime."""

    def __init__(self, codes: np.ndarray):
        self.n = len(codes)
        values = codes.astype(np.int64) + 1
        self.hashes = [np.concatenate([[0], np.cumsum(values * p.upto(self.n) % prime) % prime])
                       for p, prime in zip(_POWERS, PRIMES)]

    def same(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Whether the spans of ``length`` code points at the two starts are equal."""
        for own, its, powers, prime in zip(self.hashes, other.hashes, _POWERS, PRIMES):
            shift = powers.upto(abs(start - other_start) + 1)[-1]
            a = int(own[start + length] - own[start]) % prime
            b = int(its[other_start + length] - its[other_start]) % prime
            if start < other_start:
                a = a * int(shift) % prime
            else:
                b = b * int(shift) % prime
            if a != b:
                return False
        return True

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest equal spans that begin at the two starts."""
        most = min(self.n - start, other.n - other_start)
        return bisect_left(range(most), True,
                           key=lambda k: not self.same(start, other, other_start, k + 1))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")


def _cuts(prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions after which spans begin, and their levels: half as many reach the next level.

    A cut's level depends on the ``WINDOW`` code points before it only. The lowest levels are
    left out, so that spans are not too short and at most ``2 * POINTS`` cuts remain.
    """
    n = len(prefixes) - 1
    if n <= WINDOW:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    windows = ((prefixes[WINDOW:] - prefixes[:-WINDOW]) % PRIMES[0]
               * _INVERSE.upto(n - WINDOW + 1) % PRIMES[0])
    least = max(WINDOW, _step(n)).bit_length() - 1
    # The low bits of a product with an odd number depend on low bits only: take higher ones.
    mixed = (windows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(
        np.int64) | 1 << 32
    at = np.flatnonzero(mixed & ((1 << least) - 1) == 0)
    levels = np.log2(mixed[at] & -mixed[at]).astype(np.int64)
    while len(at) > 2 * POINTS:
        least += 1
        at, levels = at[levels >= least], levels[levels >= least]
    return at + WINDOW, levels


def fingerprint(text: str) -> str:
    """``length.whole text's hash.prefix hashes.suffix hashes.cuts``, in hexadecimal.

    A cut is its position, the hash of the prefix before it and its level, in 8 digits each.

    Prefixes and suffixes end at multiples of the smallest power of two that gives at most
    ``POINTS`` of them, so the points of two texts coincide on the coarser of their grids.
    """
    codes = code_points(text)
    ahead, back = PrefixHashes(codes), PrefixHashes(codes[::-1])
    at = np.arange(1, len(codes) // _step(len(codes)) + 1) * _step(len(codes))
    whole = "".join(f"{int(h[-1]):08x}" for h in ahead.hashes)
    points = [h[at].astype(">u4").tobytes().hex() for h in (ahead.hashes[0], back.hashes[0])]
    places, levels = _cuts(ahead.hashes[0])
    cuts = np.stack([places, ahead.hashes[0][places], levels], axis=1).astype(">u4").tobytes().hex()
    return f"{len(codes):x}.{whole}.{points[0]}.{points[1]}.{cuts}"


def _step(n: int) -> int:
    return 1 << max(0, (-(-n // POINTS) - 1).bit_length())


def _spans(size: int, whole: str, cuts: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """``start, end, hash`` of the spans between the cuts from level ``least`` on."""
    cuts = cuts[cuts[:, 2] >= least]
    at = np.concatenate([[0], cuts[:, 0], [size]])
    hashes = np.concatenate([[0], cuts[:, 1], [int(whole[:8], 16)]])
    own = np.diff(hashes) % PRIMES[0] * _INVERSE.upto(size + 1)[at[:-1]] % PRIMES[0]
    return list(zip(at[:-1].tolist(), at[1:].tolist(), own.tolist()))


def likeness(a: str, b: str) -> float:
    """Share of the longer text that both have in common, from 0 to 1.

    Counted are what they share from their start and up to their end, and equal spans between.
    """
    if a == b:
        return 1.0
    (n, whole, *own, cuts), (m, its_whole, *its, its_cuts) = a.split("."), b.split(".")
    n, m = int(n, 16), int(m, 16)
    step = max(_step(n), _step(m))
    ends = []
    for x, y in zip(own, its):
        x, y = ([p[k * 8:k * 8 + 8] for k in range(step // _step(size) - 1, len(p) // 8,
                                                   step // _step(size))]
                for p, size in ((x, n), (y, m)))
        most = min(len(x), len(y))
        # Equal prefixes stay equal when shortened: binary search for the first difference.
        ends.append(step * bisect_left(range(most), True, key=lambda k: x[k] != y[k]))
    cuts, its_cuts = (np.frombuffer(bytes.fromhex(c), ">u4").astype(np.int64).reshape(-1, 3)
                      for c in (cuts, its_cuts))
    # Spans are comparable on the coarser of the two levels.
    least = max((int(c[:, 2].min()) for c in (cuts, its_cuts) if len(c)), default=0)
    spans, others = _spans(n, whole, cuts, least), _spans(m, its_whole, its_cuts, least)
    shared = min(_covered(n, ends, spans, others), _covered(m, ends, others, spans))
    return min(1.0, shared / max(n, m, 1))


def _covered(size: int, ends: list[int], spans: list[tuple], others: list[tuple]) -> int:
    """Code points in the shared start and end or in a span that the other text has, too."""
    known = {(end - start, value) for start, end, value in others if end - start >= WINDOW}
    low, high = ends[0], max(ends[0], size - ends[1])
    return size - (high - low) + sum(
        max(0, min(end, high) - max(start, low)) for start, end, value in spans
        if (end - start, value) in known)


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited version of it, and compare both and its successor.

    The edit replaces the last quarter of the code points by the start of the next document in
    the order of ``doc_id`` (the last is followed by the first). Null texts are empty; rows
    without an id come first; rows that share an id are ordered by text.

    Rows are dealt into ranges of ids, and the first document of a range also goes to the
    range before it: one shuffle brings every document next to its successor. Each range has a
    task of its own, and there are more of them for more text.
    """
    spark = docs.sparkSession
    smallest = -(1 << 63)
    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("doc_id", F.lit(smallest)).cast("long").alias("_key"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // RANGE_BYTES))
    steps = F.array(*[F.lit(k / ranges) for k in range(1, ranges)] or [F.lit(0.5)])
    low, inner = rows.agg(F.min("_key"), F.percentile_approx("_key", steps, 20 * ranges)).first()
    cuts = np.array(sorted({low or 0, *(inner or [])}), dtype=np.int64)

    @F.pandas_udf("array<struct<slot:int,guest:boolean>>")
    def places(keys: pd.Series) -> pd.Series:
        slots = np.searchsorted(cuts, keys.to_numpy(), side="right") - 1
        return pd.Series([
            [{"slot": int(s), "guest": False}]
            + [{"slot": int(s - 1) % len(cuts), "guest": True}] * bool(cuts[s] == key)
            for s, key in zip(slots, keys)])

    placed = (rows.withColumn("_at", F.explode(places("_key")))
              .select("text", "_key", "_at.slot", "_at.guest")
              .repartitionById(ranges, "slot").sortWithinPartitions("slot", "guest", "_key", "text"))
    own_id = F.nullif("doc_id", F.lit(smallest)).cast(docs.schema["doc_id"].dataType)
    return placed.mapInPandas(_compare_neighbours, _RESULT).withColumn("doc_id", own_id)


_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
           "edited_fingerprint string, "
           "near_edited double, near_next double")


def _compare_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk sorted rows; each is finished when its successor in the same range arrives."""
    columns = [part.split()[0] for part in _RESULT.split(", ")]
    before = None
    for batch in batches:
        out = []
        for doc_id, text, slot, guest in zip(batch["_key"], batch["text"], batch["slot"],
                                             batch["guest"]):
            if guest and (before is None or before[2] != slot):
                continue  # the range is finished already
            own = fingerprint(text)
            if before is not None and before[2] == slot:
                out.append(_compare(*before[:2], before[3], text, own))
            before = None if guest else (doc_id, text, slot, own)
        yield pd.DataFrame(out, columns=columns)


def _compare(doc_id, text: str, own: str, following: str, its: str) -> tuple:
    cut = len(text) // 4
    edited = text[:len(text) - cut] + following[:cut]
    changed = fingerprint(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
            own, changed, likeness(own, changed), likeness(own, its))
