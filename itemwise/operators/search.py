"""Searching and describing the catalog.

``search`` applies any of eighteen criteria in one ``where``: numeric ranges on
the statistics, the density range (0.5 to 1 unless turned off), token matches
on tag cells, variable terms and the longitudinal flag. The describe functions
summarize one catalog column; ``facet_summary`` counts all facets in one pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemwise.functions import split_tags, split_variables
from itemwise.operators.ranking import global_rank

NUMERIC_CRITERIA = ("n_responses", "n_categories", "n_participants", "n_items",
                    "responses_per_participant", "responses_per_item")
TAG_CRITERIA = ("age_range", "child_age", "construct_type", "construct_name", "sample",
                "measurement_tool", "item_format", "language", "license")
DEFAULT_DENSITY = (0.5, 1.0)
_UNSET = object()


class SearchError(ValueError):
    """A search criterion is malformed or unknown."""


def numeric_predicate(c: Column, value) -> Column:
    """Scalar or ``[v]``: equality. ``[lo, hi]``: inclusive range, ``None`` open. Nulls fail."""
    if isinstance(value, (list, tuple)):
        if len(value) == 1:
            return c.isNotNull() & (c == F.lit(value[0]))
        if len(value) != 2:
            raise SearchError(f"a range needs one or two bounds, got {len(value)}")
        lo, hi = value
        pred = c.isNotNull()
        if lo is not None:
            pred = pred & (c >= F.lit(lo))
        if hi is not None:
            pred = pred & (c <= F.lit(hi))
        return pred
    return c.isNotNull() & (c == F.lit(value))


def tag_predicate(c: Column, values) -> Column:
    """True when a comma token of the cell equals one of ``values`` exactly."""
    values = [values] if isinstance(values, str) else list(values)
    if not values:
        return F.lit(False)
    wanted = F.array(*[F.lit(v) for v in values])
    return c.isNotNull() & F.arrays_overlap(split_tags(c), wanted)


def variable_predicate(c: Column, terms, strict_prefix: bool = False) -> Column:
    """Every term must match a variable token, ignoring case.

    A term containing ``_`` is a prefix; its trailing underscores are dropped
    (so ``cov_`` also matches ``covid``) unless ``strict_prefix``. Other terms
    must equal a token. A null variable list fails.
    """
    terms = [terms] if isinstance(terms, str) else list(terms)
    tokens = split_variables(c, lower=True)
    preds = [c.isNotNull()]
    for term in terms:
        t = term.lower()
        if "_" in t:
            prefix = t if strict_prefix else t.rstrip("_")
            preds.append(F.exists(tokens, _starts_with(prefix)))
        else:
            preds.append(F.array_contains(tokens, t))
    return reduce(lambda a, b: a & b, preds)


def longitudinal_predicate(c: Column, flag: bool) -> Column:
    """Equality with the flag; a null flag fails both ways."""
    return c.isNotNull() & (c == F.lit(bool(flag)))


def _starts_with(prefix: str):
    return lambda v: v.startswith(prefix)


def criteria_predicate(density=DEFAULT_DENSITY, var=None, longitudinal=None,
                       strict_prefix: bool = False, **criteria) -> Column:
    """The conjunction of all given criteria, as one column expression."""
    preds = []
    for key, value in criteria.items():
        if value is None:
            continue
        if key in NUMERIC_CRITERIA:
            preds.append(numeric_predicate(F.col(key), value))
        elif key in TAG_CRITERIA:
            preds.append(tag_predicate(F.col(key), value))
        else:
            raise SearchError(f"unknown search criterion {key!r}")
    if density is not None:
        preds.append(numeric_predicate(F.col("density"), density))
    if var is not None:
        preds.append(variable_predicate(F.col("variables"), var, strict_prefix))
    if longitudinal is not None:
        preds.append(longitudinal_predicate(F.col("longitudinal"), longitudinal))
    return reduce(lambda a, b: a & b, preds, F.lit(True))


def search(catalog: DataFrame, **criteria) -> DataFrame:
    """Matching table names with their code-point rank (``name, rank``)."""
    names = catalog.where(criteria_predicate(**criteria)).select("name")
    return global_rank(names, ["name"])


def density_removed(catalog: DataFrame, density=DEFAULT_DENSITY) -> DataFrame:
    """Catalog size and how many tables the density range removes (nulls included)."""
    keep = F.coalesce(numeric_predicate(F.col("density"), density), F.lit(False))
    return catalog.agg(F.count(F.lit(1)).alias("total"), F.count_if(~keep).alias("removed"))


def describe_numeric(catalog: DataFrame, column: str) -> DataFrame:
    """min, max, mean, exact median, sample std, non-null count and null count."""
    c = F.col(column).cast("double")
    return catalog.agg(
        F.min(c).alias("min"), F.max(c).alias("max"), F.avg(c).alias("mean"),
        F.median(c).alias("median"), F.stddev_samp(c).alias("std"),
        F.count(c).alias("count"), F.count_if(c.isNull()).alias("null_count"))


def _ranked_counts(values: DataFrame, value_col: str = "value") -> DataFrame:
    counts = values.groupBy(value_col).agg(F.count(F.lit(1)).alias("count"))
    return global_rank(counts, [F.col("count").desc(), F.col(value_col).asc()])


def describe_tags(catalog: DataFrame, column: str, split: bool = False) -> DataFrame:
    """Counts of whole non-null cells of ``column``, most frequent first (``rank``).

    With ``split`` the comma tokens are counted instead (a table once per token),
    matching what tag searches compare against.
    """
    cells = catalog.where(F.col(column).isNotNull())
    if split:
        values = cells.select(F.explode(F.array_distinct(split_tags(F.col(column)))).alias("value"))
    else:
        values = cells.select(F.col(column).alias("value"))
    return _ranked_counts(values)


def describe_variables(catalog: DataFrame) -> DataFrame:
    """Occurrences of each variable name across tables, case kept, most frequent first."""
    tokens = catalog.where(F.col("variables").isNotNull()).select(
        F.explode(split_variables(F.col("variables"), lower=False)).alias("value"))
    return _ranked_counts(tokens)


def describe_longitudinal(catalog: DataFrame) -> DataFrame:
    """Two rows, true and false, with their table counts; nulls ignored."""
    spark = catalog.sparkSession
    flags = spark.createDataFrame([(True,), (False,)], "value boolean")
    counts = (catalog.where(F.col("longitudinal").isNotNull())
              .groupBy(F.col("longitudinal").alias("value")).agg(F.count(F.lit(1)).alias("n")))
    return (flags.join(counts, "value", "left")
            .select("value", F.coalesce("n", F.lit(0)).cast("long").alias("count")))


def facet_summary(catalog: DataFrame, facets: dict[str, str]) -> DataFrame:
    """Whole-cell counts of every facet in one pass: ``facet, value, count, rank``.

    ``facets`` maps the reported facet name to the catalog column.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("facet"), F.col(col).alias("value"))
                      for name, col in facets.items()])
    cells = catalog.select(F.explode(pairs).alias("p")).select("p.facet", "p.value") \
        .where(F.col("value").isNotNull())
    counts = cells.groupBy("facet", "value").agg(F.count(F.lit(1)).alias("count"))
    within = Window.partitionBy("facet").orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(within))


def top_tokens(catalog: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The ``k`` most common tokens of a tag column (tables counted once per token)."""
    tokens = catalog.select(F.explode(F.array_distinct(split_tags(F.col(column)))).alias("token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col("token").asc()).limit(k)
    order = Window.orderBy(F.col("count").desc(), F.col("token").asc())
    return top.withColumn("rank", F.row_number().over(order))


def tokenize_tags(tags: DataFrame, columns) -> DataFrame:
    """One row per token of every tag cell: ``table, column, pos, token``.

    Null cells and cells exactly ``NA`` are skipped; positions count kept tokens.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column"),
                               F.when(F.col(c) != "NA", split_tags(F.col(c))).alias("tokens"))
                      for c in columns])
    per_cell = tags.select("table", F.explode(cells).alias("cell")) \
        .select("table", "cell.column", "cell.tokens")
    return per_cell.select("table", "column", F.posexplode("tokens").alias("pos", "token")) \
        .select("table", "column", (F.col("pos") + 1).cast("int").alias("pos"), "token")
