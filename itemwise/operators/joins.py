"""Joining per-table facts onto row-level data.

Per-table facts (modal wave, item count, refusal) have one row per study table,
so they are usually tiny next to the responses. They are broadcast only after
their size has been measured against the session's broadcast threshold. Past it
the join shuffles, with the rows of each key dealt to several tasks, so a table
that holds a large share of all rows is joined and passed on in parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemwise.session import shared_dir

_FALLBACK_LIMIT = 10 * 1024 * 1024


#: Tasks that share the rows of one key when both sides are shuffled; a power of two.
SALTS = 16
_SALT = "_salt"

_UNITS = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
          "g": 1 << 30, "gb": 1 << 30}


def broadcast_limit(spark: SparkSession) -> int:
    """Bytes below which a measured side may be broadcast (negative: never)."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", str(_FALLBACK_LIMIT))
    number = raw.strip().lower()
    unit = number.lstrip("-0123456789").strip()
    digits = number[: len(number) - len(unit)].strip() if unit else number
    return int(digits) * _UNITS.get(unit, 1)


def _width(data_type: T.DataType) -> int:
    # Generous per-value widths: text and nested values are assumed long.
    if isinstance(data_type, T.StructType):
        return sum(_width(f.dataType) for f in data_type.fields) + 8
    if isinstance(data_type, (T.ArrayType, T.MapType)):
        return 256
    if isinstance(data_type, (T.StringType, T.BinaryType)):
        return 64
    return 8


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """Rows times a generous width of one row of ``df``'s schema."""
    return rows * (_width(df.schema) + 16)


def materialize(df: DataFrame) -> tuple[DataFrame, int]:
    """Write a small derived frame to the shared checkpoint folder and count it.

    The checkpoint cuts the lineage, so losing an executor never forces the
    scan that produced the frame to run again, and its size becomes known.
    """
    kept = checkpointed(df)
    return kept, kept.count()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the session's checkpoint folder."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def join_measured(big: DataFrame, small: DataFrame, on, how: str = "inner",
                  rows: int | None = None, size_bytes: int | None = None) -> DataFrame:
    """Join ``small`` onto ``big``, broadcasting it only when measured small enough.

    ``rows`` is a known upper bound on the rows of ``small`` and ``size_bytes``
    one on its size; without either the frame is persisted and counted first.
    """
    spark = big.sparkSession
    if size_bytes is None:
        if rows is None:
            small, rows = materialize(small)
        size_bytes = estimated_bytes(small, rows)
    limit = broadcast_limit(spark)
    if 0 <= limit and size_bytes <= limit:
        return big.join(F.broadcast(small), on, how)
    return _salted_join(big, small, [on] if isinstance(on, str) else list(on), how)


def _salted_join(big: DataFrame, small: DataFrame, on: list[str], how: str) -> DataFrame:
    """Shuffle join on ``on`` and a salt taken from the row; ``small`` is copied per salt.

    Each row of ``big`` meets one copy, so any join type that keeps to ``big`` is unchanged.
    The salt is never null by its type. Otherwise Spark would filter ``big`` for it down at the scan,
    and no longer share what ``big`` and ``small`` are both computed from.
    """
    plain = [f.name for f in big.schema.fields
             if f.name not in on and isinstance(f.dataType, T.AtomicType)][:3]
    if not plain:
        return big.join(small, on, how)
    salted = big.withColumn(_SALT, F.xxhash64(*plain).bitwiseAND(SALTS - 1))
    copies = small.withColumn(_SALT, F.explode(F.sequence(F.lit(0).cast("long"),
                                                          F.lit(SALTS - 1).cast("long"))))
    return salted.join(copies, [*on, _SALT], how).drop(_SALT)
