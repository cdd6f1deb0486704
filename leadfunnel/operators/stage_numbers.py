"""Helpers for aggregating history by `stage_order` and resolving stage names afterwards.

Aggregating a string column forces a sort aggregate, whereas numbers and dates allow a hash aggregate. A stage order
almost always maps to one name, so only entries whose order is shared by several names need a second pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class StageOrderLookup:
    """Lookup from a history's stage orders to stage names. `stage_order` is a tinyint, so there are at most 256.

    Pass `stages` to avoid scanning the history. It must contain every (`stage_order`, `stage`) pair in the history.
    """

    def __init__(self, history: DataFrame, stages: DataFrame | None = None):
        stage_pairs_df = (
            history if stages is None else stages.dropna(subset="stage_order")
        )
        lookup_rows = (
            stage_pairs_df.select("stage_order", "stage")
            .distinct()
            .groupBy("stage_order")
            .agg(F.expr("if(count(*) = 1, min(stage), NULL)"))
            .collect()
        )
        self._history = history
        self._sole_names: dict[int, str | None] = dict(sorted(lookup_rows))

    def sole_name(self) -> Column:
        """Return the stage name for a row's `stage_order`, or null if it maps to multiple names."""
        name_map = F.create_map(
            *(F.lit(item) for pair in self._sole_names.items() for item in pair)
        )
        return F.try_element_at(name_map.cast("map<tinyint, string>"), "stage_order")

    def is_shared(self) -> Column:
        """Return whether a row's `stage_order` maps to multiple names."""
        return F.col("stage_order").isin(
            [order for order, name in self._sole_names.items() if name is None]
        )

    def shared_entries(self) -> DataFrame:
        """Return the history entries whose `stage_order` maps to multiple names."""
        return self._history.filter(self.is_shared())

    def with_names(self, df: DataFrame, resolved_names_df: DataFrame) -> DataFrame:
        """Add `stage` to a DataFrame with `lead_id` and `stage_order` columns.

        For shared stage orders, the name and any extra columns come from `resolved_names_df`, which the caller
        derives from `shared_entries`. If no stage order is shared, Catalyst eliminates the join.
        """
        shared_df = resolved_names_df.withColumnsRenamed(
            {"lead_id": "shared_lead", "stage_order": "shared_order"}
        )
        # BETWEEN keeps stage_order out of the join key, so rows already partitioned by lead aren't reshuffled.
        join_condition = F.expr(
            "lead_id = shared_lead AND stage_order BETWEEN shared_order AND shared_order"
        )
        return (
            df.join(shared_df, join_condition, "left")
            .withColumn("stage", F.coalesce(self.sole_name(), "stage"))
            .drop("shared_lead", "shared_order")
        )

    def with_chosen_names(self, df: DataFrame, name_agg_sql: str) -> DataFrame:
        """Add `stage`, resolving shared stage orders with the SQL aggregate `name_agg_sql` per lead and stage order."""
        resolved_names_df = (
            self.shared_entries()
            .groupBy("lead_id", "stage_order")
            .agg(F.expr(f"{name_agg_sql} AS stage"))
        )
        return self.with_names(df, resolved_names_df)


def stage_spans(history: DataFrame) -> DataFrame:
    """Return one row per lead and stage order, with its first `entry_date` and the dates of adjacent stages.

    An entry with a null date still counts as entering the stage. `prev_entry_date` is the lead's last entry date at
    the nearest lower stage order with a non-null date. `has_next` indicates whether the lead has a higher stage
    order, and `next_entry_date` is its first entry date at the next one.
    """
    window_sql = "OVER (PARTITION BY lead_id ORDER BY stage_order)"
    return (
        history.groupBy("lead_id", "stage_order")
        .agg(
            F.min("entry_date").alias("entry_date"),
            F.max("entry_date").alias("last_entry_date"),
        )
        .selectExpr(
            "* EXCEPT (last_entry_date)",
            f"lag(last_entry_date) IGNORE NULLS {window_sql} AS prev_entry_date",
            f"lead(stage_order) {window_sql} IS NOT NULL AS has_next",
            f"lead(entry_date) {window_sql} AS next_entry_date",
        )
    )
