"""Learn the response-time bucket edges that best separate conversion rates, to validate the hand-picked ones."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.functions.labels import is_won, response_band
from leadfunnel.operators.ranking import running_total
from leadfunnel.sources.scratch import checkpoint_result

# Number of evenly spaced response-time quantiles used as candidate edges.
_NUM_QUANTILES = 400
_HOURS_PER_BLOCK = 100


def learned_response_buckets(leads: DataFrame, num_buckets: int = 4) -> DataFrame:
    """Bucket leads by known response time so that the per-bucket conversion rates minimize log loss.

    Returns each bucket's upper edge, lead count and conversion count, fastest first. The result is empty if
    there are too few distinct response times.
    """
    counts = checkpoint_result(
        leads.filter(F.isnotnull("response_hours"))
        .groupBy(F.col("response_hours").alias("hours"))
        .agg(F.count("*").alias("leads"), F.count_if(is_won()).alias("converted"))
    )
    bins = _bin_by_quantile(counts, num_buckets).collect()
    if len(bins) < num_buckets:
        return _count_by_bucket(counts.limit(0), [Decimal(0)])
    bins.sort()
    splits = find_optimal_splits(
        [row.leads for row in bins], [row.converted for row in bins], num_buckets
    )
    return _count_by_bucket(counts, [bins[split - 1].hours for split in splits])


def find_optimal_splits(
    lead_counts: Sequence[int], win_counts: Sequence[int], num_buckets: int
) -> list[int]:
    """Return the split indices that group consecutive bins into `num_buckets` buckets with minimum total log loss."""
    cum_leads = np.cumsum([0, *lead_counts], dtype=float)
    cum_wins = np.cumsum([0, *win_counts], dtype=float)
    n_leads = cum_leads - cum_leads[:, None]
    n_won = cum_wins - cum_wins[:, None]
    segment_loss = np.where(
        n_leads > 0,
        _n_log_n(n_leads) - _n_log_n(n_won) - _n_log_n(n_leads - n_won),
        np.inf,
    )

    min_loss, backpointers = segment_loss[0], []
    for _ in range(num_buckets - 1):
        candidate_loss = min_loss[:, None] + segment_loss
        backpointers.append(candidate_loss.argmin(axis=0))
        min_loss = candidate_loss.min(axis=0)
    end_indices = [len(lead_counts)]
    for best_starts in reversed(backpointers):
        end_indices.insert(0, int(best_starts[end_indices[0]]))
    return end_indices[:-1]


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _bin_by_quantile(counts: DataFrame, num_buckets: int) -> DataFrame:
    """Merge the response times between adjacent quantiles, producing about twice as many bins as quantiles.

    The shortest few times get their own bins, so there are enough bins even if nearly all leads share one time.
    """
    total_leads = counts.select(F.sum("leads")).scalar()
    max_unmerged_hours = (
        counts.orderBy("hours").limit(num_buckets - 1).select(F.max("hours")).scalar()
    )
    return (
        running_total(counts, "hours", "leads", F.expr(f"hours DIV {_HOURS_PER_BLOCK}"))
        .withColumns({"everyone": total_leads, "shortest": max_unmerged_hours})
        .groupBy(
            F.expr(f"(running_total - leads) * {_NUM_QUANTILES} DIV everyone"),
            F.expr(f"running_total * {_NUM_QUANTILES} DIV everyone"),
            F.expr("if(hours <= shortest, hours, NULL)"),
        )
        .agg(
            F.max("hours").alias("hours"),
            F.sum("leads").alias("leads"),
            F.sum("converted").alias("converted"),
        )
        .select("hours", "leads", "converted")
    )


def _count_by_bucket(counts: DataFrame, edges: Sequence[Decimal]) -> DataFrame:
    return (
        counts.groupBy(response_band(F.col("hours"), edges).alias("bucket_order"))
        .agg(
            F.max("hours").alias("hours"),
            F.sum("leads").alias("leads"),
            F.sum("converted").alias("converted"),
        )
        .selectExpr(
            "bucket_order",
            f"if(bucket_order <= {len(edges)}, hours, NULL) AS upper_hours",
            "leads",
            "converted",
        )
        .orderBy("bucket_order")
    )
