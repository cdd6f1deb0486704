"""Cleaning of raw lead exports. No step drops rows; `with_rejection_reason` then flags the invalid ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.functions.arithmetic import ratio
from leadfunnel.functions.constraints import rejection_reason, build_constraint_rules
from leadfunnel.functions.dates import month_label, month_number
from leadfunnel.functions.labels import Hours, response_bucket, standard_spelling
from leadfunnel.operators.joins import LookupTable
from leadfunnel.operators.ranking import compute_cumulative_counts, doubled_median_sql
from leadfunnel.schema import HOURS, LEADS, RESPONSE_EDGES, SOURCES, STAGES
from leadfunnel.sources.scratch import checkpoint_result


def standardize_categories(raw: DataFrame) -> DataFrame:
    """Trim and title-case source and stage, so that "  social media" and "SOCIAL MEDIA" map to the same value."""
    categories = {"lead_source": SOURCES, "sales_stage": STAGES}
    return raw.withColumns(
        {
            name: standard_spelling(F.col(name), canonical)
            for name, canonical in categories.items()
        }
    )


def nullify_invalid_deal_values(raw: DataFrame) -> DataFrame:
    """Replace deal values of zero or less with null. The lead's outcome is unchanged."""
    return raw.withColumn("deal_value", F.expr("if(deal_value > 0, deal_value, NULL)"))


def compute_median_response_hours(
    leads: DataFrame, by: str = "lead_source"
) -> DataFrame:
    """Compute the exact `median_hours`, to one decimal place, per non-null value of `by` that has response times."""
    return (
        compute_cumulative_counts(leads, by, "response_hours")
        .groupBy(by)
        .agg(
            F.expr(
                f"{ratio(doubled_median_sql('response_hours'), '2', HOURS)} AS median_hours"
            )
        )
        .dropna()
    )


def impute_response_hours(
    raw: DataFrame, medians: LookupTable | None = None, by: str = "lead_source"
) -> DataFrame:
    """Fill null response times from `medians`, which defaults to the medians of `raw` grouped by `by`."""
    medians = medians or LookupTable(
        checkpoint_result(compute_median_response_hours(raw, by)), by
    )
    return (
        medians.join(raw)
        .withColumn("response_hours", F.coalesce("response_hours", "median_hours"))
        .select(*raw.columns)
    )


def derive_first_contact(raw: DataFrame) -> DataFrame:
    """Fill null contact dates by adding the response time to midnight on the creation date."""
    derived_date = F.expr("date_add(date_created, int(floor(response_hours / 24)))")
    return raw.withColumn(
        "first_contact_time", F.coalesce("first_contact_time", derived_date)
    )


def add_response_bucket(
    raw: DataFrame, edges: Sequence[Hours] = RESPONSE_EDGES
) -> DataFrame:
    """Add the response time bucket. `edges` are the inclusive upper bounds of all buckets but the last."""
    return raw.withColumn(
        "response_bucket", response_bucket(F.col("response_hours"), edges)
    )


def add_month_columns(raw: DataFrame) -> DataFrame:
    """Add the label and number of the creation month."""
    date_created = F.col("date_created")
    return raw.withColumns(
        {"month": month_label(date_created), "month_num": month_number(date_created)}
    )


def clean_leads(raw: DataFrame, medians: LookupTable | None = None) -> DataFrame:
    """Apply all cleaning steps. The lead table's columns come first, followed by any extra columns in `raw`.

    Order matters: medians are computed per standardized source, and contact dates and buckets use the imputed hours.
    """
    return (
        raw.transform(standardize_categories)
        .transform(nullify_invalid_deal_values)
        .transform(impute_response_hours, medians)
        .transform(derive_first_contact)
        .transform(add_response_bucket)
        .transform(add_month_columns)
        .select(
            *LEADS.columns, *(name for name in raw.columns if name not in LEADS.types)
        )
    )


def with_rejection_reason(cleaned: DataFrame) -> DataFrame:
    """Add a `reason` column naming the lead table constraint that a row violates, or null if the row is valid."""
    return cleaned.withColumn("reason", rejection_reason(build_constraint_rules(LEADS)))


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(F.isnull("reason")).drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their rejection reasons."""
    return validated.filter(F.isnotnull("reason"))


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Report, per standardized source, how many values cleaning changes and which median it imputes.

    Nulls are counted per source before the join with the medians, so no raw row is joined or shuffled.
    """
    standardized = standardize_categories(
        raw.selectExpr("*", "lead_source AS raw_source", "sales_stage AS raw_stage")
    )
    can_derive_contact = "first_contact_time IS NULL AND date_created IS NOT NULL"
    change_counts = standardized.groupBy("lead_source").agg(
        F.expr("count(*) AS raw_rows"),
        F.expr("count_if(lead_source IS DISTINCT FROM raw_source) AS sources_changed"),
        F.expr("count_if(sales_stage IS DISTINCT FROM raw_stage) AS stages_changed"),
        F.expr("count_if(deal_value <= 0) AS values_removed"),
        F.expr("count_if(response_hours IS NULL) AS hours_missing"),
        F.expr(f"count_if({can_derive_contact}) AS datable"),
        F.expr(
            f"count_if({can_derive_contact} AND response_hours IS NOT NULL) AS datable_by_own_hours"
        ),
    )
    return change_counts.join(
        compute_median_response_hours(standardized).hint("merge"), "lead_source", "left"
    ).selectExpr(
        "lead_source",
        "raw_rows",
        "sources_changed",
        "stages_changed",
        "values_removed",
        "if(median_hours IS NULL, 0, hours_missing) AS hours_filled",
        "if(median_hours IS NULL, datable_by_own_hours, datable) AS contacts_filled",
        "median_hours",
    )
