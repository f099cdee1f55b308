"""Reapply manual corrections to a panel that has been reparsed since they were made.

This is a cell-level three-way merge between the ``stored_value`` that the analyst saw, the
``edited_value`` that replaced it, and the ``panel_value`` in the newer panel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    when,
)

from cropledger.domain import MONTH_KEY, VALUE_COLUMNS, VALUES_SCHEMA
from cropledger.functions import evaluate_once
from cropledger.operators.panel import fill_calendar

CORRECTED_SCHEMA = (
    f"series_id bigint, crop string, report_month date, origin string, {VALUES_SCHEMA}"
)
EDIT_SCHEMA = """
    series_id bigint, crop string, report_month date, column_name string,
    stored_value double, edited_value double, edit_kind string"""


def merge_corrections(
    panel: DataFrame, edits: DataFrame, prefer_edits: bool = False
) -> DataFrame:
    """Return merged values for each month in ``panel`` or ``edits``, with each edit's outcome in ``corrections``.

    The ``outcome`` is the first of these that applies:

    * ``unreadable``: none of the cell's edits is a number or a blank;
    * ``contested``: the cell was edited in several files, and they disagree;
    * ``adopted``: the panel already has the edited value;
    * ``applied``: the panel still has the original value, and the edit replaces it;
    * ``conflict``: both changed, to different values. The panel value is kept unless ``prefer_edits`` is set.

    A month that is not ``in_panel`` is treated as all null. Edits are aggregated first, so each month joins
    to a single row of at most twelve cells, however many edits there are.
    """

    def resolve_cell(cell: Column) -> Column:
        edit = cell["least"]
        panel_value = coalesce(
            *(when(cell["column_name"] == name, col(name)) for name in VALUE_COLUMNS)
        )
        outcome = (
            when(edit.isNull(), "unreadable")
            .when(~edit.eqNullSafe(cell["greatest"]), "contested")
            .when(panel_value.eqNullSafe(edit["edited_value"]), "adopted")
            .when(panel_value.eqNullSafe(edit["stored_value"]), "applied")
            .otherwise("conflict")
        )
        should_apply_edit = outcome.isin(
            ["applied", "conflict"] if prefer_edits else ["applied"]
        )
        return struct(
            cell["column_name"].alias("column_name"),
            edit["stored_value"].alias("stored_value"),
            edit["edited_value"].alias("edited_value"),
            panel_value.alias("panel_value"),
            outcome.alias("outcome"),
            when(should_apply_edit, edit["edited_value"])
            .otherwise(panel_value)
            .alias("merged_value"),
        )

    months = (
        panel.selectExpr(*MONTH_KEY, "origin", *VALUE_COLUMNS, "true AS in_panel")
        .join(_group_edits_by_month(edits), MONTH_KEY, "full")
        .withColumn("corrections", evaluate_once(transform("cells", resolve_cell)))
        .withColumn(
            "merged",
            map_from_arrays("corrections.column_name", "corrections.merged_value"),
        )
    )
    value_exprs = (
        f"IF(map_contains_key(merged, '{name}'), merged['{name}'], {name}) AS {name}"
        for name in VALUE_COLUMNS
    )
    return months.selectExpr(
        *MONTH_KEY,
        "origin",
        "in_panel IS NOT NULL AS in_panel",
        *value_exprs,
        "corrections",
    )


def build_corrected_panel(merged: DataFrame) -> DataFrame:
    """Build a gap-free panel from :func:`merge_corrections` output. Manually added months extend the calendar."""
    months = merged.filter(col("in_panel") | coalesce(*VALUE_COLUMNS).isNotNull())
    return fill_calendar(months.select(*MONTH_KEY, "origin", *VALUE_COLUMNS))


def get_correction_outcomes(merged: DataFrame) -> DataFrame:
    """Return one row per edited cell from :func:`merge_corrections`, with its three inputs and merged value."""
    return merged.select(*MONTH_KEY, inline("corrections"))


def _group_edits_by_month(edits: DataFrame) -> DataFrame:
    valid_edit = when(
        col("edit_kind") != "unreadable", struct("edited_value", "stored_value")
    )
    min_max_exprs = F.min(valid_edit).alias("least"), F.max(valid_edit).alias(
        "greatest"
    )
    cells = edits.groupBy(*MONTH_KEY, "column_name").agg(*min_max_exprs)
    sorted_cells = sort_array(collect_list(struct("column_name", "least", "greatest")))
    return cells.groupBy(MONTH_KEY).agg(sorted_cells.alias("cells"))
