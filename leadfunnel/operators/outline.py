"""History summary: the first and last date on which each lead entered each stage.

Funnel counts and date checks need only these dates. The summary is bucketed by lead, so a job that runs many of
them shuffles the history once instead of once or twice for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.schema import STAGES
from leadfunnel.sources.catalog import write_bucketed
from leadfunnel.sources.folders import Folder

_STANDARD_STAGES = dict(enumerate(STAGES, start=1))
_ENDPOINT_AGGREGATES = {"first": "min", "last": "max"}


def build_history_summary(
    history: DataFrame, work_dir: Folder, namespace: str
) -> DataFrame:
    """Write the summary to `work_dir` and return it as rows of `lead_id`, `stage`, `stage_order` and `entry_date`.

    Dated entries into the standard stages are pivoted to one row per lead. All other entries keep one row per lead,
    stage name and stage number. Both are partially aggregated before the shuffle, so a hot lead causes no skew.
    `namespace` must exist; it holds a table while the summary is being written.
    """
    matches_stage = " OR ".join(
        f"(stage_order = {n} AND stage = '{stage}')"
        for n, stage in _STANDARD_STAGES.items()
    )
    is_standard = F.expr(f"({matches_stage}) IS TRUE AND entry_date IS NOT NULL")
    date_aggregates = (
        F.expr(f"{agg_func}(if(stage_order = {n}, entry_date, NULL)) AS {endpoint}_{n}")
        for n in _STANDARD_STAGES
        for endpoint, agg_func in _ENDPOINT_AGGREGATES.items()
    )
    standard = history.filter(is_standard).groupBy("lead_id").agg(*date_aggregates)
    nonstandard = (
        history.filter(~is_standard)
        .groupBy(
            "lead_id",
            F.col("stage").alias("other_stage"),
            F.col("stage_order").alias("other_order"),
        )
        .agg(
            *(
                F.expr(f"{agg_func}(entry_date) AS {endpoint}_other")
                for endpoint, agg_func in _ENDPOINT_AGGREGATES.items()
            )
        )
        .withColumn("is_other", F.lit(True))
        .repartition("lead_id")
    )
    per_lead = standard.unionByName(nonstandard, allowMissingColumns=True)
    bucketed = write_bucketed(work_dir, "outline", per_lead, "lead_id", namespace)

    stage_structs = [
        _stage_struct(f"'{stage}'", f"{n}Y", str(n), f"first_{n} IS NOT NULL")
        for n, stage in _STANDARD_STAGES.items()
    ]
    stage_structs.append(
        _stage_struct("other_stage", "other_order", "other", "is_other")
    )
    return (
        bucketed.selectExpr("lead_id", f"inline(array({', '.join(stage_structs)}))")
        .filter("entered")
        .selectExpr(
            "*", "posexplode(array(first_day, last_day)) AS (position, entry_date)"
        )
        .filter("position = 0 OR last_day > first_day")
        .select("lead_id", "stage", "stage_order", "entry_date")
    )


def _stage_struct(name_sql: str, order_sql: str, suffix: str, entered_sql: str) -> str:
    date_fields = ", ".join(
        f"{endpoint}_{suffix} AS {endpoint}_day" for endpoint in _ENDPOINT_AGGREGATES
    )
    return f"struct({name_sql} AS stage, {order_sql} AS stage_order, {date_fields}, {entered_sql} AS entered)"
