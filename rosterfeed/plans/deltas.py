"""Change feeds for downstream consumers that load rosters incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfeed.operators.changes import changed_keys, compare_rows, classify_change
from rosterfeed.sources.scratch import materialize
from rosterfeed.sources.tables import StoredTable


def write_delta(
    before_df: DataFrame, after_df: DataFrame, key_col: str, delta_table: StoredTable
) -> DataFrame:
    """Write the added and removed rows to `delta_table` and return a summary per sign-on ID.

    `key_col` is the sign-on ID column. Rows with a null key are dropped, since consumers cannot
    identify them.
    """
    compared_df = materialize(
        compare_rows(before_df, after_df).dropna(subset=[key_col])
    )
    action = F.when(F.col("in_after"), "added").otherwise("removed")
    changed_df = compared_df.filter(F.col("in_before") != F.col("in_after"))
    delta_table.replace(changed_df.select(action.alias("action"), *before_df.columns))
    change_type = classify_change("add", "remove", "change").alias("change_type")
    return changed_keys(compared_df, [key_col]).select(
        key_col, change_type, "rows_added", "rows_removed"
    )
