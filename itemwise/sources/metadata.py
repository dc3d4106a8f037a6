"""Reading the side tables with their declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from itemwise.operators.catalog import nullify_na, prune_stale


def load_stats(stats: DataFrame) -> DataFrame:
    """Every statistics row as stored, NaN in floating columns read as null."""
    return stats.select(*[F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name)
                          if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)
                          for f in stats.schema.fields])


def load_tags(tags: DataFrame, listing: DataFrame) -> DataFrame:
    """Tag rows of tables listed in main, cells exactly 'NA' read as null."""
    return nullify_na(prune_stale(tags, listing))


def load_biblio(biblio: DataFrame, listing: DataFrame) -> DataFrame:
    """Bibliography rows of tables listed in main, unchanged."""
    return prune_stale(biblio, listing)
