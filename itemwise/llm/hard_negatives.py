"""Hard negatives for contrastive training: rows nearly as close to an anchor as its positives.

Anchors are compared with all rows in blocks, by a threshold join after the L2AP method. The
vectors of a block are listed dimension by dimension, without the last dimensions of those whose
remaining length can't reach the threshold alone. Partial scores are added up over the lists,
and pairs are dropped once even parallel remainders would leave them below the threshold. What is
left gets its full score. Thresholds start high and are lowered for the anchors whose windows
aren't full yet. Each block returns what it contributes at most, so little is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemwise.operators.joins import checkpointed

#: Components are compared in steps of one over this.
SCALE = 256
ROWS_PER_BLOCK = 16_384
ANCHORS_PER_BLOCK = 2_048
#: Anchors scored at once, which bounds the memory of a task.
ANCHORS_AT_ONCE = 256
#: Dimensions between two looks at what can be dropped.
STRIDE = 16
#: How much a threshold is lowered if windows aren't full.
LOWERING = 0.6


class ListedVectors:
    """Vectors of a block, ready for threshold joins. Dimensions come by falling energy."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort(-(vectors ** 2).sum(axis=0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.cuts = [*range(0, vectors.shape[1], STRIDE), vectors.shape[1]]
        self.rest = self._rests(self.vectors)

    def _rests(self, vectors: np.ndarray) -> np.ndarray:
        """Length of each vector from every cut on, a little too large rather than too small."""
        return np.stack([np.sqrt((vectors[:, cut:] ** 2).sum(axis=1)) for cut in self.cuts]) \
            * (1 + 1e-9)

    def reaching(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, ...]:
        """``query, row, score`` of all pairs with a score of at least the query's ``least``."""
        queries = queries[:, self.order]
        own = self._rests(queries)
        longest, lowest = own[0].max(initial=0), least.min(initial=np.inf)
        rows = np.flatnonzero(self.rest[0] * longest >= lowest)
        partial = np.zeros((len(queries), len(rows)))
        added = np.zeros(len(rows), "i8")  # cuts up to which a row's score is added up
        bound = partial + np.inf
        for k, (start, end) in enumerate(zip(self.cuts, self.cuts[1:])):
            # Rows whose remainder could still decide are listed under these dimensions.
            listed = (added == k) & (self.rest[k][rows] * longest >= lowest)
            if not listed.any():
                break
            partial[:, listed] += queries[:, start:end] @ self.vectors[rows[listed], start:end].T
            added[listed] = k + 1
            bound = partial + own[added].T * self.rest[added, rows]
            alive = (bound >= least[:, None]).any(axis=0)
            rows, added = rows[alive], added[alive]
            partial, bound = partial[:, alive], bound[:, alive]
        query, at = np.nonzero(bound >= least[:, None])
        score = np.einsum("ij,ij->i", queries[query], self.vectors[rows[at]])
        kept = score >= least[query]
        return query[kept], rows[at[kept]], score[kept]


def _first(query: np.ndarray, row_id: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
    """Positions of the first ``count`` rows of each query, by falling score, then id."""
    order = np.lexsort((row_id, -score, query))
    starts = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - starts < count]


def nearest_alike(anchors: dict, rows: dict, count: int) -> Iterator[tuple]:
    """``anchor position, 0, row id, score``: first ``count`` other rows of the anchor's label."""
    for label in np.unique(anchors["labels"]):
        mine = np.flatnonzero(anchors["labels"] == label)
        same = np.flatnonzero(rows["labels"] == label)
        if not len(same):
            continue
        listed, ids = ListedVectors(rows["vectors"][same]), rows["ids"][same]
        longest = np.sqrt((rows["vectors"][same] ** 2).sum(axis=1)).max()
        least = np.sqrt((anchors["vectors"][mine] ** 2).sum(axis=1)) * longest * LOWERING
        while len(mine):
            query, row, score = listed.reaching(anchors["vectors"][mine], least)
            other = ids[row] != anchors["ids"][mine][query]
            query, row, score = query[other], row[other], score[other]
            full = (np.bincount(query, minlength=len(mine)) >= count) | np.isneginf(least)
            done = full[query]
            best = np.flatnonzero(done)[_first(query[done], ids[row[done]], score[done], count)]
            yield mine[query[best]], np.zeros(len(best), "i8"), ids[row[best]], score[best]
            mine, least = mine[~full], least[~full] * LOWERING
            least[least < 1] = -np.inf


def below_positives(anchors: dict, rows: dict, count: int, low: int, high: int) -> Iterator[tuple]:
    """``anchor position, positive number, row id, score`` of the first rows of other labels with
    a score from ``low`` to ``high`` percent of the positive's."""
    positives = anchors["scores"]
    usable = ~np.isnan(positives) & (positives >= 0)
    bottom = np.where(usable, low * positives / 100, np.inf).min(axis=1)
    mine = np.flatnonzero(np.isfinite(bottom))
    listed, ids = ListedVectors(rows["vectors"]), rows["ids"]
    least = np.maximum(bottom, np.where(usable, high * positives / 100, 0).max(axis=1) * LOWERING)
    bottom, least = bottom[mine], least[mine]
    while len(mine):
        query, row, score = listed.reaching(anchors["vectors"][mine], least)
        other = rows["labels"][row] != anchors["labels"][mine][query]
        query, row, score = query[other], row[other], score[other]
        full, found = least <= bottom, []
        filled = np.ones(len(mine), bool)
        for k in range(positives.shape[1]):
            limit = positives[mine, k]
            inside = (100 * score <= high * limit[query]) & (100 * score >= low * limit[query])
            best = np.flatnonzero(inside)[_first(query[inside], ids[row[inside]], score[inside],
                                                 count)]
            filled &= ~usable[mine, k] | (np.bincount(query[best], minlength=len(mine)) >= count)
            found.append(best)
        full |= filled
        for k, best in enumerate(found):
            best = best[full[query[best]]]
            yield mine[query[best]], np.full(len(best), k), ids[row[best]], score[best]
        mine, bottom, least = mine[~full], bottom[~full], least[~full]
        least = np.maximum(bottom, least * LOWERING)


def _blocks(rows: DataFrame, per_block: int, n_rows: int) -> DataFrame:
    """Rows dealt evenly to blocks, one row each: number, ids, labels, vectors and scores."""
    n_blocks = n_rows // per_block + 1

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        width = int(group["vector"].str.len().max())
        vectors = np.stack([np.pad(v, (0, width - len(v))) for v in group["vector"]])
        scores = np.stack(group["scores"]) if "scores" in group else np.zeros((0, 0))
        return pd.DataFrame([{
            "block": int(group["block"].iloc[0]), "width": width,
            "ids": group["vec_id"].to_numpy("i8").tobytes(),
            "labels": group["label"].to_numpy("i8").tobytes(),
            "vectors": vectors.astype("<f8").tobytes(), "scores": scores.astype("<f8").tobytes()}])

    return rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))) \
        .groupBy("block").applyInPandas(pack, "block long, width int, ids binary, labels binary, "
                                              "vectors binary, scores binary")


def _joined(anchors: DataFrame, n_anchors: int, rows: DataFrame, n_rows: int,
            search: Callable[[dict, dict], Iterator[tuple]], n_scores: int = 0) -> DataFrame:
    """``anchor_id, positive, vec_id, score`` found by ``search`` in every two blocks."""

    def opened(block: pd.Series, side: str, start: int, end: int | None, width: int) -> dict:
        vectors = np.frombuffer(block[f"{side}_vectors"], "<f8").reshape(-1, block[f"{side}_width"])
        scores = np.frombuffer(block[f"{side}_scores"], "<f8")
        return {"ids": np.frombuffer(block[f"{side}_ids"], "<i8")[start:end],
                "labels": np.frombuffer(block[f"{side}_labels"], "<i8")[start:end],
                "vectors": np.pad(vectors[start:end], ((0, 0), (0, width - vectors.shape[1]))),
                "scores": scores.reshape(-1, n_scores)[start:end] if n_scores else None}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, pair in batch.iterrows():
                width = max(pair["a_width"], pair["b_width"])
                whole = opened(pair, "b", 0, None, width)
                for start in range(0, len(pair["a_ids"]) // 8, ANCHORS_AT_ONCE):
                    some = opened(pair, "a", start, start + ANCHORS_AT_ONCE, width)
                    for anchor, number, row_id, score in search(some, whole):
                        yield pd.DataFrame({"anchor_id": some["ids"][anchor], "positive": number,
                                            "vec_id": row_id, "score": score.astype("i8")})

    def side(blocks: DataFrame, letter: str) -> DataFrame:
        return blocks.select("block", *[F.col(c).alias(f"{letter}_{c}") for c in
                                        ("width", "ids", "labels", "vectors", "scores")])

    # Every block of anchors is sent to every block of rows.
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"),
                                      F.lit(n_rows // ROWS_PER_BLOCK).cast("long")))
    asked = side(_blocks(anchors, ANCHORS_PER_BLOCK, n_anchors), "a").withColumn("block", everywhere)
    compared = side(_blocks(rows, ROWS_PER_BLOCK, n_rows), "b")
    # Blocks look small to Spark, as it can't tell the length of their bytes. Shuffled on both sides,
    # they never pass through the driver.
    pairs = asked.join(compared.hint("merge"), "block").drop("block")
    return pairs.mapInPandas(compare, "anchor_id long, positive int, vec_id long, score long")


def _ranked(found: DataFrame, count: int) -> DataFrame:
    first = Window.partitionBy("anchor_id", "positive").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, scale: int = SCALE) -> DataFrame:
    """For every anchor and positive, the closest rows of other labels that are clearly less close.

    ``vectors`` has ``vec_id, label, embedding``; ``anchors`` is an SQL condition on them. Scores are
    inner products of the components in whole steps of ``1 / scale``, so they are the same on any
    cluster. Higher scores come first, ties by ``vec_id``. An anchor's positives are the
    first other rows of its label; their negatives have scores from ``low`` to ``high`` percent
    of the positive's. Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; a positive without negatives has no rows.

    Rows with a null label, null vector or a null or non-finite component take no part. A
    shorter vector counts as ending in zeros. Rows with the anchor's ``vec_id`` are not its
    positives. An empty table gives no rows.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # Floor gives whole numbers, which doubles add up exactly.
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = checkpointed(vectors.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
        .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), steps.alias("vector")))
    asked = rows.where(anchors)
    n_rows, n_anchors = rows.count(), asked.count()
    alike = checkpointed(_ranked(_joined(
        asked, n_anchors, rows, n_rows, lambda a, b: nearest_alike(a, b, positives)), positives))
    scores = alike.groupBy("anchor_id").agg(F.map_from_entries(
        F.collect_list(F.struct("rank", F.col("score").cast("double")))).alias("by_rank"))
    numbered = F.array(*[F.coalesce(F.try_element_at("by_rank", F.lit(k + 1)), F.lit(float("nan")))
                         for k in range(positives)])
    with_scores = asked.join(scores, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "label", "vector", numbered.alias("scores"))
    found = _ranked(_joined(with_scores, n_anchors, rows, n_rows, lambda a, b: below_positives(
        a, b, negatives, low, high), positives), negatives)
    known = alike.select("anchor_id", (F.col("rank") - 1).alias("positive"),
                         F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(known, ["anchor_id", "positive"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
