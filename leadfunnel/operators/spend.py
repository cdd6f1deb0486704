"""Cost and return on spend by marketing channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.functions.arithmetic import money_sum, wide_ratio
from leadfunnel.functions.labels import is_won, standard_spelling
from leadfunnel.schema import DECIMAL_2DP, MONEY_TOTAL, SOURCES


def channel_return_on_spend(leads: DataFrame, spend: DataFrame) -> DataFrame:
    """Return spend, leads, revenue, cost per lead and conversion, and return on spend per source and month.

    Covers every source and month in either table. Manually entered source names in `spend` are normalized first.
    Null sources and months get their own rows, so column totals reconcile with the inputs. Refunds reduce spend,
    and return on spend is null unless net spend is positive.
    Both tables are aggregated, unioned and re-aggregated, which avoids a join.
    """
    monthly_spend_df = spend.groupBy(
        standard_spelling(F.col("lead_source"), SOURCES).alias("lead_source"),
        F.trunc("spend_date", "month").alias("month_start"),
    ).agg(F.sum("amount").alias("spend"))
    monthly_leads_df = leads.groupBy(
        "lead_source", F.trunc("date_created", "month").alias("month_start")
    ).agg(
        F.count("*").alias("total_leads"),
        F.count_if(is_won()).alias("converted_leads"),
        F.expr(money_sum("deal_value")).alias("revenue"),
    )
    metric_types = {
        "spend": DECIMAL_2DP,
        "total_leads": "bigint",
        "converted_leads": "bigint",
        "revenue": MONEY_TOTAL,
    }
    spend_cents_sql = "100 * spend"
    return (
        monthly_spend_df.unionByName(monthly_leads_df, allowMissingColumns=True)
        .groupBy("lead_source", "month_start")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).cast(data_type).alias(name)
                for name, data_type in metric_types.items()
            )
        )
        .selectExpr(
            "*",
            f"{wide_ratio(spend_cents_sql, '100 * total_leads', DECIMAL_2DP)} AS cost_per_lead",
            f"{wide_ratio(spend_cents_sql, '100 * converted_leads', DECIMAL_2DP)} AS cost_per_conversion",
            f"{wide_ratio('100 * revenue', f'greatest({spend_cents_sql}, 0)', DECIMAL_2DP)} AS return_on_spend",
        )
    )
