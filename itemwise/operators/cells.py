"""The answers that item statistics and models are computed from.

They are the cells of the reshape with its default settings (no timestamped tables, modal wave,
respondents who answered at least a tenth of the labels), but with infinite responses read as
unreadable, and without cells that have no readable value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemwise.functions import to_finite
from itemwise.operators import reshape

TABLE = reshape.TABLE


def with_finite_responses(responses: DataFrame) -> DataFrame:
    """``responses`` with ``resp`` as a finite double or null."""
    reshape.check_columns(responses)
    return responses.withColumn("resp", to_finite("resp", responses.schema["resp"].dataType))


def answer_cells(responses: DataFrame, method: str = "mean",
                 density_threshold: float | None = 0.1) -> DataFrame:
    """``table_name, id, label, value``: one row per respondent and label with a readable value.

    ``method`` collapses repeated answers as in :func:`reshape.collapse`. An empty table gives no
    rows.
    """
    rows = reshape.prepared(with_finite_responses(responses))
    plan = reshape.table_plan(rows)
    cells = reshape.collapse(reshape.kept_rows(rows, plan), method)
    return (reshape.dense_cells(cells, density_threshold).where(F.col("value").isNotNull())
            .select(TABLE, "id", "label", "value"))
