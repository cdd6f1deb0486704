"""Analysis of how individual leads move through the funnel over time.

These operators need each lead's entries in order, but a single catch-all lead may hold a third of the history.
To avoid skew, no task processes all of a lead's raw entries: they are first aggregated per stage, or per stage
and day, which leaves few rows per lead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadfunnel.functions.arithmetic import ratio
from leadfunnel.functions.labels import is_won
from leadfunnel.operators.joins import shuffle_join_by_lead
from leadfunnel.operators.ranking import compute_cumulative_counts, doubled_median_sql
from leadfunnel.operators.stage_numbers import StageOrderLookup, stage_spans
from leadfunnel.schema import CLOSED_ORDER
from leadfunnel.session import estimate_num_partitions
from leadfunnel.sources.scratch import checkpoint_result

# An open lead counts as stalled once it has been idle for more than this many days.
MAX_IDLE_DAYS = 30

# History ids are unique, so a block of consecutive ids has at most this many rows.
_IDS_PER_BLOCK = 4_000_000
# Number of salt buckets for the duplicates of one step. Each bucket keeps one copy, which is harmless because a
# repeated step isn't a transition.
_LANES = 64


def time_in_stage(history: DataFrame) -> DataFrame:
    """Count the leads that advanced or stalled in each stage, and compute the mean days to advance.

    Days are measured from a lead's first entry into the stage to its first entry into its next higher stage.
    Lost leads have no exit date, so they count as stalled and are excluded from the mean. Leads neither advance nor
    stall at or after the closing stage. A transition with a null date at either end counts as an advance, but is
    excluded from the mean.
    """
    stage_lookup = StageOrderLookup(history)
    by_name = stage_lookup.shared_entries().groupBy("lead_id", "stage_order", "stage")
    is_open = f"stage_order < {CLOSED_ORDER}"
    entry_date = F.when(stage_lookup.is_shared(), F.col("name_entered")).otherwise(
        F.col("entry_date")
    )
    return (
        stage_lookup.with_names(
            stage_spans(history), by_name.agg(F.min("entry_date").alias("name_entered"))
        )
        .withColumn(
            "days", F.when(F.expr(is_open), F.datediff("next_entry_date", entry_date))
        )
        .groupBy("stage", "stage_order")
        .agg(
            F.expr("count(*) AS leads_entered"),
            F.expr(f"count_if({is_open} AND has_next) AS leads_advanced"),
            F.expr(f"count_if({is_open} AND NOT has_next) AS leads_stalled"),
            F.expr(f"{ratio('sum(days)', 'count(days)')} AS avg_days_to_advance"),
        )
    )


def open_leads(leads: DataFrame, history: DataFrame) -> DataFrame:
    """Return the unconverted leads that have history but never closed, each with its latest entry.

    The entry is given as `stage_order` and `entry_date`, and may be a move back to an earlier stage. `idle_days`
    is the number of days from that entry to the latest date in the history.
    """
    idle_days = F.datediff(history.select(F.max("entry_date")).scalar(), "entry_date")
    return shuffle_join_by_lead(
        leads.filter(~is_won()),
        _get_latest_open_entries(history).withColumn("idle_days", idle_days),
    )


def stalled_leads(
    leads: DataFrame, history: DataFrame, max_idle_days: int = MAX_IDLE_DAYS
) -> DataFrame:
    """Return the open leads that have been idle for more than `max_idle_days`, with their current stage."""
    stalled = open_leads(leads, history).filter(F.col("idle_days") > max_idle_days)
    return _with_current_stage(stalled, history).selectExpr(
        "lead_id",
        "lead_source",
        "stage AS current_stage",
        "entry_date AS last_entry_date",
        "idle_days",
    )


def time_to_dropoff(history: DataFrame, losses: DataFrame) -> DataFrame:
    """Count lost leads per last stage and loss reason, and summarize the days from stage entry to loss.

    Each lead counts once, using its earliest loss on or after its latest entry. Leads that ever closed are excluded.
    Losses are first deduplicated per lead and day, so the date range bounds the rows a hot lead adds to the join.
    """
    daily_losses = losses.dropna(subset=["lead_id", "lost_date"]).groupBy(
        "lead_id", "lost_date"
    )
    lost_leads = (
        shuffle_join_by_lead(
            _get_latest_open_entries(history),
            daily_losses.agg(F.min_by("reason", "loss_id").alias("reason")),
        )
        .filter("lost_date >= entry_date")
        .groupBy("lead_id", "stage_order")
        .agg(
            F.min_by("reason", "lost_date").alias("reason"),
            F.expr("min(datediff(lost_date, entry_date)) AS days"),
        )
    )
    exits = _with_current_stage(lost_leads, history).selectExpr(
        "struct(stage, stage_order, reason) AS way_out", "days"
    )
    return (
        compute_cumulative_counts(exits, "way_out", "days")
        .groupBy("way_out")
        .agg(
            F.expr("sum(n) AS leads_dropped"),
            F.expr(f"{ratio('sum(n * days)', 'sum(n)')} AS avg_days"),
            F.expr(f"{ratio(doubled_median_sql('days'), '2')} AS median_days"),
            F.expr("max(days) AS max_days"),
        )
        .select("way_out.*", "leads_dropped", "avg_days", "median_days", "max_days")
    )


def daily_stage_occupancy(history: DataFrame) -> DataFrame:
    """Count the leads in each stage at the end of every day that has at least one entry.

    Each entry adds one to its stage and subtracts one from the lead's previous stage. Occupancy is the running sum
    of these deltas, which avoids exploding each lead into one row per day.
    """
    lead_window = Window.partitionBy("lead_id").orderBy(
        "entry_date", "stage_order", "last_id"
    )
    daily_transitions = checkpoint_result(
        history.groupBy("lead_id", "entry_date", "stage_order", "stage")
        .agg(F.max("history_id").alias("last_id"))
        .withColumn("left_stage", F.lag("stage").over(lead_window))
        .groupBy(F.col("entry_date").alias("as_of_date"), "left_stage", "stage")
        .agg(F.count("*").alias("leads"))
    )
    inflows = daily_transitions.selectExpr("as_of_date", "stage", "leads AS change")
    outflows = daily_transitions.filter(F.isnotnull("left_stage")).selectExpr(
        "as_of_date", "left_stage", "-leads"
    )
    # Every stage needs a row for every date. The set of dates is bounded by the date range, not by the row count.
    all_dates = daily_transitions.select(F.collect_set("as_of_date")).scalar()
    zero_deltas = (
        daily_transitions.select("stage")
        .distinct()
        .withColumn("calendar", all_dates)
        .selectExpr("explode(calendar)", "stage", "0")
    )
    return (
        inflows.union(outflows)
        .union(zero_deltas)
        .groupBy("as_of_date", "stage")
        .agg(F.sum("change").alias("change"))
        .selectExpr(
            "as_of_date",
            "stage",
            "sum(change) OVER (PARTITION BY stage ORDER BY as_of_date) AS leads_at_stage",
        )
    )


def stage_transitions(
    history: DataFrame, ids_per_block: int = _IDS_PER_BLOCK
) -> DataFrame:
    """Compute the transition count, distinct lead count and mean days per transition for each pair of stages.

    Transitions that skip stages or go backward are included. A consecutive entry into the same stage isn't a
    transition and doesn't reset the entry date.
    """
    stage_lookup = StageOrderLookup(history)
    num_partitions = estimate_num_partitions(history)
    step_keys = ("lead_id", "entry_date", "stage_order")
    # Most steps are distinct, so deduplicating before the shuffle would hold a whole input split in memory.
    unambiguous_steps = (
        history.filter(~stage_lookup.is_shared())
        .selectExpr(
            *step_keys, f"pmod(history_id DIV {ids_per_block}, {_LANES}) AS lane"
        )
        .repartition(num_partitions, *step_keys, "lane")
        .distinct()
        .select(*step_keys, F.lit(1).alias("times"))
    )
    lead_window = Window.partitionBy("lead_id").orderBy(
        "entry_date", "stage_order", "first_id"
    )
    # Unambiguous steps are shuffled without their stage names, which are restored afterward from the stage number.
    transitions = (
        _compute_block_transitions(
            stage_lookup.shared_entries(), ids_per_block, num_partitions
        )
        .unionByName(unambiguous_steps, allowMissingColumns=True)
        .repartition(num_partitions, "lead_id")
        .withColumns(
            {
                name: F.coalesce(name, stage_lookup.sole_name())
                for name in ("stage", "exit_stage")
            }
        )
        .withColumn(
            "from_stage",
            F.coalesce("from_stage", F.lag("exit_stage").over(lead_window)),
        )
        .filter("from_stage IS DISTINCT FROM stage")
        .withColumn(
            "days", F.datediff("entry_date", F.lag("entry_date").over(lead_window))
        )
        .filter(F.isnotnull("from_stage"))
    )
    return (
        transitions.groupBy("lead_id", "from_stage", F.col("stage").alias("to_stage"))
        .agg(F.sum("times").alias("times"), F.sum("days").alias("days"))
        .groupBy("from_stage", "to_stage")
        .agg(
            F.expr("sum(times) AS moves"),
            F.expr("count(*) AS leads"),
            F.expr(f"{ratio('sum(days)', 'sum(times)')} AS avg_days"),
        )
    )


def _get_latest_open_entries(history: DataFrame) -> DataFrame:
    """Return the `stage_order` and `entry_date` of the latest entry for each lead that never closed."""
    # Pack the date and stage number (low byte) into one bigint, so that a single max in a hash aggregate finds both.
    latest_entry = (
        "max(shiftleft(bigint(unix_date(entry_date)), 8) + stage_order + 128)"
    )
    return (
        history.groupBy("lead_id")
        .agg(
            F.expr(f"{latest_entry} AS last_entry"),
            F.max("stage_order").alias("furthest_order"),
        )
        .filter(f"furthest_order < {CLOSED_ORDER}")
        .selectExpr(
            "lead_id",
            "tinyint((last_entry & 255) - 128) AS stage_order",
            "date_from_unix_date(int(shiftright(last_entry, 8))) AS entry_date",
        )
    )


def _with_current_stage(latest_entries: DataFrame, history: DataFrame) -> DataFrame:
    stage_lookup = StageOrderLookup(history.filter(f"stage_order < {CLOSED_ORDER}"))
    return stage_lookup.with_chosen_names(
        latest_entries, "max_by(stage, struct(entry_date, history_id))"
    )


def _compute_block_transitions(
    history: DataFrame, ids_per_block: int, num_partitions: int
) -> DataFrame:
    """Aggregate each lead's entries into distinct transitions per date, stage number and block of ids.

    A block's first entry yields a row with a null `from_stage`. Because several stages share the stage number, the
    lead can also move between them within the block: each distinct transition adds a row with its count in `times`.
    Only the block's first transition can have a nonzero duration. `exit_stage` is the last stage in the block.
    """
    block_keys = ("lead_id", "entry_date", "stage_order", "id_block")
    block_window = Window.partitionBy(*block_keys).orderBy("history_id")
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        history.withColumn("id_block", F.expr(f"history_id DIV {ids_per_block}"))
        .repartition(num_partitions, *block_keys)
        .withColumns(
            {
                "from_stage": F.lag("stage").over(block_window),
                "exit_stage": F.last("stage").over(full_block_window),
            }
        )
        .filter("from_stage IS DISTINCT FROM stage")
        .groupBy(*block_keys, "from_stage", "stage", "exit_stage")
        .agg(F.min("history_id").alias("first_id"), F.count("*").alias("times"))
    )
