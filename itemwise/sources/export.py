"""Writing tables and citation files.

Table exports are distributed writes: a folder of part files in CSV (with a
header), Parquet or JSON. Citation entries are few (at most one per table) and
go to one UTF-8 text file, each entry followed by a blank line.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemwise.sources.loading import SEARCH_ORDER, TABLE, first_source


@dataclass(frozen=True)
class ExportResult:
    """Outcome of an export: the deciding source (None: not found) and the rows written."""

    source: str | None
    path: str | None
    rows: DataFrame

    @property
    def status(self) -> str:
        return "written" if self.source else "not found"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def _set_aside(fs, jvm, target) -> str:
    """Move an existing ``target`` to a new sibling name and return that name.

    Replacing an export never removes what was there: the earlier file or
    folder stays beside the new one as ``<path>.replaced-<id>``.
    """
    aside = jvm.org.apache.hadoop.fs.Path(f"{target.toString()}.replaced-{uuid.uuid4().hex}")
    if not fs.rename(target, aside):
        raise OSError(f"could not move {target.toString()} aside to {aside.toString()}")
    return aside.toString()


def write_table(df: DataFrame, path: str, fmt: str = "csv", overwrite: bool = False,
                header: bool = True) -> str | None:
    """Write ``df`` as a folder of parts; an existing folder is an error unless ``overwrite``.

    With ``overwrite`` the parts are written under a fresh sibling name first
    and moved to ``path`` only once complete; an existing folder is moved aside
    (see ``_set_aside``), whose new name is returned.
    """
    fs, target, jvm = _hadoop_fs(df.sparkSession, path)
    staged = f"{path}.parts-{uuid.uuid4().hex}" if overwrite and fs.exists(target) else path
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", str(header).lower())
    writer.save(staged)
    if staged == path:
        return None
    aside = _set_aside(fs, jvm, target) if fs.exists(target) else None
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staged), target):
        raise OSError(f"could not move {staged} to {path}")
    return aside


def export_table(responses: DataFrame, listing: DataFrame, name: str, path: str,
                 fmt: str = "csv", overwrite: bool = False, header: bool = True,
                 order=SEARCH_ORDER) -> ExportResult:
    """Write the raw rows of ``name`` (no coercion) if a source in ``order`` lists it.

    Nothing is written for an unlisted name. Write errors are not caught.
    """
    source = first_source(listing, name, order)
    rows = responses.where(F.col(TABLE) == name)
    if source is None:
        return ExportResult(None, None, rows.limit(0))
    write_table(rows, path, fmt, overwrite, header)
    return ExportResult(source, path, rows)


def write_text_file(entries: DataFrame, column: str, order_col: str, path: str,
                    overwrite: bool = True) -> bool:
    """Write ``column`` of ``entries`` in ``order_col`` order to the single file ``path``.

    Each value is followed by a blank line, in UTF-8. Returns False (and writes
    nothing) when there are no entries. The parts are written next to the
    target under a fresh name made in this call, then the one part is renamed
    to ``path`` and that folder removed. An existing file at ``path`` is moved
    aside (see ``_set_aside``), never deleted.
    """
    if entries.limit(1).count() == 0:
        return False
    spark = entries.sparkSession
    fs, target, jvm = _hadoop_fs(spark, path)
    if fs.exists(target) and not overwrite:
        raise FileExistsError(path)
    staging = f"{path}.parts-{uuid.uuid4().hex}"
    (entries.repartition(1).sortWithinPartitions(order_col).select(column)
     .write.option("lineSep", "\n\n").option("encoding", "UTF-8").text(staging))
    staged = jvm.org.apache.hadoop.fs.Path(staging)
    parts = [s.getPath() for s in fs.listStatus(staged) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    # On a checksummed file system (local disk) move the bare file, so no checksum
    # sidecar lands next to the target; the part's own one goes with the folder.
    checksummed = jvm.org.apache.hadoop.fs.ChecksumFileSystem._java_lang_class.isInstance(fs)
    mover = fs.getRawFileSystem() if checksummed else fs
    if fs.exists(target):
        _set_aside(fs, jvm, target)
    if not mover.rename(parts[0], target):
        raise OSError(f"could not move {parts[0]} to {path}")
    fs.delete(staged, True)
    return True
