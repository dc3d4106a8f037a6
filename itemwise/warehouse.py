"""One object for everyday use: a session and a warehouse folder, and the common tasks.

Every method returns a lazy DataFrame (or writes and reports what it wrote)
and delegates to the operators; nothing is collected beyond table names and
single values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemwise.operators import catalog as catalogs
from itemwise.operators import citations, diagnostics, listing, reshape, search
from itemwise.operators.dedup import dedup_responses
from itemwise.operators.joins import join_measured
from itemwise.sources import TableStore, loading
from itemwise.sources.export import ExportResult, export_table, write_text_file
from itemwise.sources.versions import read_latest

# describe() facets: catalog columns counted as whole cells.
TAG_FACETS = ("age_range", "child_age", "construct_type", "construct_name", "sample",
              "measurement_tool", "item_format", "language", "license")
NUMERIC_FACETS = search.NUMERIC_CRITERIA + ("density",)


class Warehouse:
    """The tables of one warehouse folder, with search, loading, reshaping and citing.

    ``statistics`` names a folder of published statistics (``profile.publish_stats``); the
    catalog then shows the latest of them instead of the warehouse's own table.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 statistics: str | None = None):
        self.spark = spark
        self.statistics = statistics
        self.store = TableStore(spark, root, fmt)

    # Discovery -----------------------------------------------------------------------

    def list_tables(self, with_metadata: bool = False) -> DataFrame:
        """Every listed table with row and variable counts, or the full catalog."""
        if with_metadata:
            return self.catalog()
        return listing.list_tables(self.store.listing(), self.store.responses())

    def catalog(self) -> DataFrame:
        s = self.store
        published = read_latest(self.spark, self.statistics) if self.statistics else None
        return catalogs.build_catalog(s.listing(), s.stats() if published is None else published,
                                      s.tags(), s.biblio())

    def search(self, **criteria) -> DataFrame:
        """Names (and rank) of catalog tables meeting all criteria; density 0.5-1 by default."""
        return search.search(self.catalog(), **criteria)

    def describe(self, facet: str) -> DataFrame:
        """Summary of one search facet over the catalog."""
        cat = self.catalog()
        if facet in NUMERIC_FACETS:
            return search.describe_numeric(cat, facet)
        if facet in TAG_FACETS:
            return search.describe_tags(cat, facet)
        if facet == "var":
            return search.describe_variables(cat)
        if facet == "longitudinal":
            return search.describe_longitudinal(cat)
        raise ValueError(f"unknown facet {facet!r}")

    def info(self, name: str | None = None) -> DataFrame:
        """Per-source summary without a name; the table's nested record with one."""
        if name is None:
            return listing.source_summary(self.store.dataset_props())
        return catalogs.table_info(self.catalog(), name)

    def item_text(self, name: str) -> DataFrame:
        return listing.item_text(self.store.item_texts(), self.store.listing(), name)

    def tables_with_item_text(self) -> DataFrame:
        return listing.tables_with_item_text(self.store.listing())

    def item_text_coverage(self) -> DataFrame:
        """Per table with wordings: which matrix labels have one, and which wordings match none."""
        s = self.store
        return listing.item_text_coverage(reshape.matrix_labels(s.responses()), s.item_texts(),
                                          s.listing())

    def waves(self) -> DataFrame:
        """Per table and wave: rows, respondents, readable answers and the modal flag."""
        return diagnostics.wave_profile(self.store.responses())

    def items(self) -> DataFrame:
        """Per table and item label on the modal wave: counts, categories and value range."""
        return diagnostics.item_profile(self.store.responses())

    def rater_agreement(self) -> DataFrame:
        """Per rated table: slots rated by several raters and the share that agree."""
        return diagnostics.rater_agreement(self.store.responses())

    # Loading and reshaping ------------------------------------------------------------

    def fetch(self, names, dedup: bool = False, wide: bool = False,
              layout: str = "long", source: str = loading.MAIN) -> DataFrame:
        """Coerced rows of the named tables, stacked; optionally de-duplicated and reshaped.

        ``source`` is ``main``, ``sim`` or ``comp``. Names it does not list give no rows; see
        :meth:`not_found`.

        ``wide=True`` gives the default mean matrix, in long form or, with
        ``layout="map"``, as one label-to-value map per respondent.
        """
        if layout not in ("long", "map"):
            raise ValueError(f"unknown layout {layout!r}; choose 'long' or 'map'")
        requested = names if isinstance(names, DataFrame) else loading.name_frame(self.spark, names)
        responses, listed = self.store.responses(), self.store.listing()
        if not dedup and not wide:
            return loading.fetch_many(responses, listed, requested, source)
        found = loading.requested_tables(requested, listed, source).withColumnRenamed("name", reshape.TABLE)
        rows = join_measured(responses, found, reshape.TABLE, "left_semi").select(*responses.columns)
        if dedup:
            rows = dedup_responses(rows)
        if not wide:
            return loading.coerce(rows)
        if layout == "map":
            return reshape.response_maps(rows, "mean")
        return reshape.response_matrix(rows, "mean")

    def not_found(self, names, source: str = loading.MAIN) -> DataFrame:
        """The requested names that ``source`` does not list."""
        requested = names if isinstance(names, DataFrame) else loading.name_frame(self.spark, names)
        return loading.missing_tables(requested, self.store.listing(), source)

    def wide_table(self, name: str, dedup: bool = False, source: str = loading.MAIN) -> DataFrame:
        """One table as ``id`` and a column per item, filled with mean responses.

        Raises for a name that is not listed and for a table with timestamped answers.
        """
        if self.not_found([name], source).head(1):
            raise ValueError(f"table {name!r} is not listed in {source!r}")
        rows = self.store.responses().where(F.col(reshape.TABLE) == name)
        if reshape.refused_tables(rows).head(1):
            raise reshape.ReshapeError(f"table {name!r} has timestamped responses (date column)")
        matrix = reshape.response_matrix(dedup_responses(rows) if dedup else rows, "mean")
        return reshape.pivot_matrix(matrix.drop(reshape.TABLE))

    @staticmethod
    def response_matrix(responses: DataFrame, method: str = "mean", wave="modal",
                        density_threshold: float | None = 0.1) -> DataFrame:
        return reshape.response_matrix(responses, method, wave, density_threshold)

    @staticmethod
    def response_maps(responses: DataFrame, method: str = "mean", wave="modal",
                      density_threshold: float | None = 0.1) -> DataFrame:
        """The matrix as one row per respondent with a label-to-value map."""
        return reshape.response_maps(responses, method, wave, density_threshold)

    # Delivering -----------------------------------------------------------------------

    def save_citations(self, names, path: str | None = None) -> DataFrame:
        """Distinct rekeyed entries of the named tables; written to ``path`` when given."""
        requested = names if isinstance(names, DataFrame) else loading.name_frame(self.spark, names)
        s = self.store
        resolved = citations.resolve_citations(citations.requests_from(requested), s.listing(),
                                               s.biblio(), s.doi_bibtex())
        entries = citations.distinct_citations(resolved)
        if path is not None:
            write_text_file(entries, "bibtex", "ord", path)
        return entries

    def export(self, name: str, path: str, fmt: str = "csv",
               overwrite: bool = False) -> ExportResult:
        """Raw rows of ``name`` as a folder of parts; with ``overwrite`` an earlier export
        at ``path`` is kept beside it as ``<path>.replaced-<id>``."""
        return export_table(self.store.responses(), self.store.listing(), name, path, fmt,
                            overwrite)
