"""Mixing sources to target weights by proportionate fair scheduling.

Every source's text, read over and over, is cut into blocks without gaps between one pass and the
next. Block ``j`` of a source with weight
``w`` may run from slot ``floor(j / w)`` and must run before ``ceil((j + 1) / w)``; in each slot
the waiting block with the earliest deadline runs. At every point of the resulting stream each
source is then less than one block away from its target share.

Slots are dealt out in whole numbers per period, so the schedule repeats: it is worked out for
one period, and all blocks of any amount of data follow from it. What rounding to whole slots adds
to a source's share or takes from it, the size of its blocks makes up for.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD = 1000
BLOCK_CHARS = 65_536
#: Below 1, small sources get more than their share of the text.
TEMPER = 0.7

_NAMES = ["_size", "_bucket", "_before", "_start", "_turn", "_slot", "_key", "_place", "_block",
          "_slots", "_total", "_at", "_whole", "_passes"]


def slots_per_period(weights: Mapping[str | None, float], period: int = PERIOD) -> dict:
    """Whole slots for each source that add up to the period, each source at least one."""
    period = max(period, len(weights))
    total = sum(weights.values())
    exact = {s: w / total * (period - len(weights)) for s, w in weights.items()}
    slots = {s: 1 + int(x) for s, x in exact.items()}
    by_rest = sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s is not None, s or ""))
    for s in by_rest[:period - sum(slots.values())]:
        slots[s] += 1
    return slots


def schedule(slots: Mapping[str | None, int]) -> list:
    """The source that runs in each slot of one period, earliest deadline first."""
    period = sum(slots.values())
    names = sorted(slots, key=lambda s: (s is not None, s or ""))
    waiting = [(0, k, 0) for k in range(len(names))]  # release, source, block
    ready: list[tuple[int, int, int]] = []
    heapq.heapify(waiting)
    order = []
    for now in range(period):
        while waiting and waiting[0][0] <= now:
            _, k, block = heapq.heappop(waiting)
            deadline = -(-(block + 1) * period // slots[names[k]])
            heapq.heappush(ready, (deadline, k, block))
        _, k, block = heapq.heappop(ready)
        order.append(names[k])
        if block + 1 < slots[names[k]]:
            heapq.heappush(waiting, ((block + 1) * period // slots[names[k]], k, block + 1))
    return order


def tempered(sizes: Mapping[str | None, int], temper: float = TEMPER) -> dict:
    """Target weights between the sources' own shares (1) and equal shares (0)."""
    return {source: max(size, 1) ** temper for source, size in sizes.items()}


def mix(docs: DataFrame, size: Column, weights: Mapping[str | None, float] | None = None,
        block: int = BLOCK_CHARS, max_passes: int | None = None) -> DataFrame:
    """The rows of ``docs`` in a mixed stream, with their ``mix_slot`` and ``mix_pass``.

    Every row appears at least once. The stream ends when the last source has been read whole;
    a source that ends earlier starts again, with its next ``mix_pass``. Order the result by
    ``mix_slot`` to read the stream. ``size`` is a row's weight, such as its length. Rows
    without a source form one of their own; sources missing in ``weights`` get the smallest
    given weight; without ``weights`` they are ``tempered``. Columns of the same names as
    those added are replaced. The number of sources is expected to fit on the driver.

    A source far smaller than its weight is thus repeated many times. ``max_passes`` bounds that: a
    source read so often is used up, and the others go on without it; with 1 nothing is repeated.

    ``block`` is the mean size of a source's turn. It is smaller where the stream would not fill a
    period, so that small tables are not repeated only to fill blocks.
    """
    docs = docs.drop("mix_slot", "mix_pass", *_NAMES)
    source = F.col("source")
    # Buckets let several tasks number one source's blocks. Rows per bucket and buckets both
    # grow with the square root of the table.
    buckets = int(docs.count() ** 0.5) + 1
    rows = (docs.withColumn("_size", F.greatest(F.coalesce(size, F.lit(0)), F.lit(1)))
            .withColumn("_key", F.xxhash64("doc_id"))
            .withColumn("_bucket", F.pmod("_key", F.lit(buckets))))
    sums = rows.groupBy("source", "_bucket").agg(F.sum("_size").alias("_total"))
    totals = {r["source"]: r["n"] for r in
              sums.groupBy("source").agg(F.sum("_total").alias("n")).collect()}
    if not totals:
        return docs.withColumn("mix_slot", F.lit(0).cast("long")).withColumn("mix_pass", F.lit(0))
    least = min(weights.values()) if weights else 1.0
    wanted = {s: weights.get(s, least) for s in totals} if weights else tempered(totals)
    slots = slots_per_period(wanted)
    order = schedule(slots)
    period = len(order)
    places: dict = {s: [] for s in slots}
    for slot, s in enumerate(order):
        places[s].append(slot)
    total = sum(wanted.values())
    # A weight of 0 still gets its one slot, so that every row appears.
    share = {s: w / total or slots[s] / period for s, w in wanted.items()}
    stream = max(n / share[s] for s, n in totals.items())
    block = min(block, stream / period)
    sizes = {s: block * share[s] * period / slots[s] for s in slots}
    last = 0
    for s, n in totals.items():
        turns, rest = divmod(int((n - 1) / sizes[s]), slots[s])
        last = max(last, turns * period + places[s][rest])
    # The passes that begin before the stream ends.
    passes = {s: int((last // period * slots[s] + bisect_right(places[s], last % period))
                     * sizes[s] / totals[s]) for s in slots}
    if max_passes is not None:
        passes = {s: min(n, max_passes - 1) for s, n in passes.items()}
    spark = docs.sparkSession
    # One row per source, with at most a period's slots over all of them.
    plan = spark.createDataFrame(
        [(s, sizes[s], totals[s], passes[s], slots[s], places[s]) for s in slots],
        f"_key {docs.schema['source'].dataType.simpleString()}, _block double, _whole long, "
        "_passes long, _slots long, _place array<long>")

    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sums.select(source.alias("_key"), F.col("_bucket").alias("_at"),
                          F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("source", "_bucket").orderBy("_key", "doc_id").rowsBetween(
        Window.unboundedPreceding, -1)
    started = rows.withColumn("_start", F.coalesce(F.sum("_size").over(within), F.lit(0))) \
        .drop("_key")
    placed = started.join(offsets, source.eqNullSafe(F.col("_key"))
                          & (F.col("_bucket") == F.col("_at"))).drop("_key", "_at")
    offset = F.col("mix_pass") * F.col("_whole") + F.col("_before") + F.col("_start")
    turn = F.floor(offset / F.col("_block"))
    slot = (F.floor(turn / F.col("_slots")) * period
            + F.get("_place", (turn % F.col("_slots")).cast("int")))
    return (placed.join(F.broadcast(plan), source.eqNullSafe(F.col("_key")))
            .withColumn("mix_pass", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_passes"))))
            .withColumn("mix_slot", slot.cast("long")).where(F.col("mix_slot") <= last)
            .select(*docs.columns, "mix_slot", F.col("mix_pass").cast("int").alias("mix_pass")))
