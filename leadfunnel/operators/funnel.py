"""Funnel drop-off analysis: how many leads reach each stage, overall and per segment or cohort.

A lead's final stage doesn't show which stages it passed through, so funnels are computed from the stage history.
The history is first aggregated to one row per lead. Partial aggregation runs before the shuffle, so a lead with
many entries causes no skew, and joins with the lead table are one-to-one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadfunnel.functions.arithmetic import percent, ratio
from leadfunnel.functions.labels import (
    Hours,
    is_fast_response,
    response_speed,
    segment_speed_labels,
)
from leadfunnel.functions.stages import stage_column
from leadfunnel.operators.joins import shuffle_join_by_lead
from leadfunnel.operators.ranking import (
    compute_cumulative_counts,
    doubled_median_sql,
    value_at_rank_sql,
)
from leadfunnel.operators.totals import aggregate_totals
from leadfunnel.schema import (
    CLOSED_STAGE,
    FAST_HOURS,
    FIRST_STAGE,
    STAGE_COLUMNS,
    STAGES,
)
from leadfunnel.session import run_templated_sql

_STAGE_TO_COLUMN = dict(zip(STAGES, STAGE_COLUMNS))

LEADS_DROPPED = "coalesce(prev_stage_leads - leads_reached, 0)"
DROP_OFF_RATE = percent("prev_stage_leads - leads_reached", "prev_stage_leads")

_STAGE_BIT_CASES = " ".join(
    f"WHEN {n} THEN if(stage = '{stage}', {1 << n}, 0)"
    for n, stage in enumerate(STAGES, 1)
)
_STAGE_REACHED_EXPRS = ", ".join(
    f"'{stage}', {n}Y, bit_get(stages, {n}) = 1" for n, stage in enumerate(STAGES, 1)
)

# Pack a lead's five standard stages into one bitmask; a plain distinct count would shuffle one row per stage.
# Any other (stage, stage_order) pair keeps its own row. Written in SQL because persistent views share the query.
REACH_QUERY = f"""
    WITH entries AS (
        SELECT lead_id, stage, stage_order, CASE stage_order {_STAGE_BIT_CASES} ELSE 0 END AS stage_bit
        FROM {{history}}
    ),
    per_lead AS (
        SELECT lead_id, if(stage_bit = 0, stage, NULL) AS other_stage,
               if(stage_bit = 0, stage_order, NULL) AS other_order, bit_or(stage_bit) AS stages
        FROM entries
        GROUP BY ALL
    ),
    patterns AS (
        SELECT other_stage, other_order, stages, count(*) AS leads FROM per_lead GROUP BY ALL
    )
    SELECT stage, stage_order, sum(leads) AS leads_reached
    FROM patterns
    LATERAL VIEW stack({len(STAGES) + 1}, {_STAGE_REACHED_EXPRS}, other_stage, other_order, stages = 0)
        unpacked AS stage, stage_order, reached
    WHERE reached
    GROUP BY ALL
"""


def final_stage_distribution(
    leads: DataFrame, stages: Sequence[str] = STAGES
) -> DataFrame:
    """Count leads per final stage, sorted in the order of `stages` with unlisted stages first."""
    return (
        aggregate_totals(leads, "sales_stage")
        .selectExpr(
            "sales_stage AS final_stage",
            "n_leads AS lead_count",
            "sum(n_leads) OVER () AS all_leads",
        )
        .selectExpr(
            "final_stage",
            "lead_count",
            f"{percent('lead_count', 'all_leads')} AS pct_of_total",
        )
        .orderBy(
            F.array_position(F.lit(list(stages)), F.col("final_stage")), "final_stage"
        )
    )


def count_reach(history: DataFrame) -> DataFrame:
    """Count the distinct `leads_reached` per stage name and number, unsorted. Skipped stages aren't inferred."""
    return run_templated_sql(REACH_QUERY, history=history)


def with_previous_stage(reach: DataFrame, *segment_columns: str) -> DataFrame:
    """Add `prev_stage_leads` to per-stage counts. Each window partition holds only one row per stage."""
    stage_window = Window.partitionBy(*segment_columns).orderBy("stage_order", "stage")
    return reach.withColumn(
        "prev_stage_leads", F.lag("leads_reached").over(stage_window)
    )


def with_dropoff(reach: DataFrame, *segment_columns: str) -> DataFrame:
    """Add the drop-off count and rate from the previous stage. The rate is null for the first stage."""
    return with_previous_stage(reach, *segment_columns).selectExpr(
        *reach.columns,
        f"{LEADS_DROPPED} AS leads_dropped",
        f"{DROP_OFF_RATE} AS drop_off_rate_pct",
    )


def sort_by_funnel_order(reach: DataFrame) -> DataFrame:
    """Sort per-stage rows by stage number, then by stage name."""
    return reach.orderBy("stage_order", "stage")


def dropoff_report(reach: DataFrame) -> DataFrame:
    """Build the drop-off report from precomputed per-stage counts."""
    return sort_by_funnel_order(with_dropoff(reach)).drop("stage_order")


def funnel_reach(history: DataFrame, reach: DataFrame | None = None) -> DataFrame:
    """Count the distinct leads that reached each stage, in funnel order. Pass `reach` to reuse precomputed counts."""
    return sort_by_funnel_order(reach or count_reach(history))


def funnel_dropoff(history: DataFrame) -> DataFrame:
    """Compute each stage's drop-off from the previous one, in funnel order. It is negative where the count rises."""
    return dropoff_report(count_reach(history))


def first_entries(history: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Pivot the history to one row per lead, with a column per stage holding its first entry date or null."""
    return history.groupBy("lead_id").agg(
        *(
            F.min(F.when(F.col("stage") == stage, F.col("entry_date"))).alias(
                stage_column(stage)
            )
            for stage in stages
        )
    )


def funnel_by_source(
    leads: DataFrame, history: DataFrame, stages: Sequence[str] = STAGES
) -> DataFrame:
    """Count leads per source with one column per stage, sorted by the last stage's count in descending order.

    Leads without history are excluded.
    """
    columns = list(map(stage_column, stages))
    if not columns or len(
        {*columns} - {"", "lead_id", "lead_source", "total_leads"}
    ) < len(columns):
        raise ValueError(
            f"each stage needs a column of its own, but their names would be {columns}"
        )
    return (
        shuffle_join_by_lead(
            leads.select("lead_id", "lead_source"), first_entries(history, stages)
        )
        .groupBy("lead_source")
        .agg(
            *(F.count(name).alias(name) for name in columns),
            F.count("*").alias("total_leads"),
        )
        .orderBy(F.desc(columns[-1]), "lead_source")
    )


def dropoff_by_segment(
    leads: DataFrame, history: DataFrame, fast_hours: Hours = FAST_HOURS
) -> DataFrame:
    """Compute the five-stage drop-off for each combination of source and response speed."""
    reach = (
        shuffle_join_by_lead(leads, first_entries(history), "left")
        .groupBy(
            "lead_source",
            response_speed(
                is_fast_response(fast_hours), segment_speed_labels(fast_hours)
            ),
        )
        .agg(
            _build_stage_array(
                lambda date_column: f"count({date_column}) AS leads_reached"
            )
        )
        .selectExpr("lead_source", "response_speed", "inline(stages)")
    )
    return with_dropoff(reach, "lead_source", "response_speed")


def cohort_funnel(
    leads: DataFrame, history: DataFrame, age_days: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Count the leads that reached each stage per creation month, in total and within each of `age_days` days.

    Recent cohorts have had less time to advance, so cohorts should only be compared at the same age.
    """

    def build_counts_sql(date_column: str) -> str:
        by_age = (
            f"count_if(datediff({date_column}, date_created) <= {age}) AS reached_{age}d"
            for age in age_days
        )
        return ", ".join(
            [
                "count(*) AS cohort_leads",
                f"count({date_column}) AS leads_reached",
                *by_age,
            ]
        )

    return (
        shuffle_join_by_lead(leads, first_entries(history), "left")
        .groupBy(F.trunc("date_created", "month").alias("cohort_month"))
        .agg(_build_stage_array(build_counts_sql))
        .selectExpr("cohort_month", "inline(stages)")
    )


def days_to_close_by_source(leads: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the sales cycle length per source, from first contact to first close. Percentiles are exact."""
    cycles = first_entries(
        history.filter(F.col("stage").isin(FIRST_STAGE, CLOSED_STAGE))
    ).select(
        "lead_id",
        F.datediff(_STAGE_TO_COLUMN[CLOSED_STAGE], _STAGE_TO_COLUMN[FIRST_STAGE]).alias(
            "days"
        ),
    )
    return (
        compute_cumulative_counts(
            shuffle_join_by_lead(leads, cycles.dropna(subset="days")),
            "lead_source",
            "days",
        )
        .groupBy("lead_source")
        .agg(
            F.expr("sum(n) AS closed_leads"),
            F.expr(f"{ratio('sum(n * days)', 'sum(n)')} AS avg_days"),
            F.expr(f"{ratio(doubled_median_sql('days'), '2')} AS median_days"),
            F.expr(
                f"{value_at_rank_sql('days', '(9 * n_all + 9) DIV 10')} AS p90_days"
            ),
            F.expr("max(days) AS max_days"),
        )
    )


def _build_stage_array(build_aggregates: Callable[[str], str]) -> Column:
    """Build a `stages` array of structs: each stage's name, number and aggregates of its `first_entries` column."""
    stage_structs = (
        f"struct('{stage}' AS stage, {order}Y AS stage_order, {build_aggregates(name)})"
        for order, (stage, name) in enumerate(_STAGE_TO_COLUMN.items(), start=1)
    )
    return F.expr(f"array({', '.join(stage_structs)}) AS stages")
