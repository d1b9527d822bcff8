"""Running totals and ranks within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, zeroifnull

from demandloom.operators.skew import SLICE, plan_slices


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Add the inclusive running total ``<weight>_running`` and the group total ``<weight>_total``.

    Large groups are summed in slices, each offset by the sum of the preceding slices.
    ``order_by`` must be unique within each group, and weights must not be null. A weight of 1
    produces ranks.
    """
    slice_plan = plan_slices(df, keys, order_by)
    if slice_plan:
        offsets_df = slice_plan.offsets(df, {name: col(name) for name in weights})
        df = slice_plan.assign_with(df, offsets_df)
    window = Window.partitionBy(*keys, *([SLICE] if slice_plan else [])).orderBy(
        *order_by
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {}
    for name in weights:
        running_total = F.sum(name).over(running_window)
        group_total = F.sum(name).over(full_window)
        if slice_plan:
            running_total += zeroifnull(f"{name}_before")
            group_total = coalesce(f"{name}_total", group_total)
        columns |= {f"{name}_running": running_total, f"{name}_total": group_total}
    temp_columns = [
        f"{name}_{suffix}" for name in weights for suffix in ("before", "within")
    ]
    return df.withColumns(columns).drop(SLICE, *temp_columns)
