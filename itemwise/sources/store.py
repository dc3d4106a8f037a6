"""Where the warehouse tables live.

A store is one folder holding each table as ``<name>.parquet`` (a file or a
folder of parts, including a folder partitioned by ``table_name``). The
responses, the listing of tables per source and dataset, the three side tables
and the citation lookup are read from there; nothing is cached on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RESPONSES = "responses"
LISTING = "table_listing"
STATS = "table_stats"
TAGS = "table_tags"
BIBLIO = "table_biblio"
DOI_BIBTEX = "doi_bibtex"
ITEM_TEXTS = "item_texts"
DATASET_PROPS = "dataset_props"


class TableStore:
    """Reads the warehouse tables of one folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def read(self, name: str, schema=None) -> DataFrame:
        """Read one table; ``schema`` fixes column types, including partition columns
        of a dataset written partitioned by ``table_name`` (so ``00012`` stays text)."""
        reader = self.spark.read.format(self.fmt)
        if schema is None:
            return reader.load(self.path(name))
        # Partition columns come last on read; restore the schema's column order.
        return reader.schema(schema).load(self.path(name)).select(*schema.fieldNames())

    def responses(self, schema=None) -> DataFrame:
        return self.read(RESPONSES, schema)

    def listing(self) -> DataFrame:
        return self.read(LISTING)

    def stats(self) -> DataFrame:
        return self.read(STATS)

    def tags(self) -> DataFrame:
        return self.read(TAGS)

    def biblio(self) -> DataFrame:
        return self.read(BIBLIO)

    def doi_bibtex(self) -> DataFrame:
        return self.read(DOI_BIBTEX)

    def item_texts(self) -> DataFrame:
        return self.read(ITEM_TEXTS)

    def dataset_props(self) -> DataFrame:
        return self.read(DATASET_PROPS)
