"""Upserting exports of new and changed leads into the lead table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.operators.joins import LookupTable, shuffle_join_by_lead
from leadfunnel.schema import LEADS
from leadfunnel.sources.scratch import checkpoint_result

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

VALUE_COLUMNS = [name for name in LEADS.columns if name != LEADS.key]


def get_latest_per_lead(exports: DataFrame) -> DataFrame:
    """Return the latest exported record for each lead, with its export time.

    Ties on export time are broken by the column values, so the result never depends on arrival order. Using an
    aggregate discards the other rows before the shuffle.
    """
    latest = exports.groupBy("lead_id").agg(
        F.max(F.struct("exported_at", *VALUE_COLUMNS)).alias("latest")
    )
    return latest.select("lead_id", "latest.*")


def get_lead_upserts(target: DataFrame, exports: DataFrame) -> DataFrame:
    """Return the rows of `exports` that insert or update a lead in `target`, at most one per lead.

    A target row that came from an export (`merged_in` is set) is replaced only by a row that ranks higher under the
    ordering of `get_latest_per_lead`, so exports may arrive in any order. Two columns record the change:
    `merge_action`, which is 'unchanged' if only the export time advances, and `replaced`, which holds the previous
    values of an updated lead.

    If the exported ids are small enough to broadcast, unaffected target rows are filtered out without a shuffle.
    Otherwise the ids of new leads are removed first, which shuffles only ids.
    `exports` is read more than once, so it should be materialized.
    """
    exported_ids = LookupTable(exports.select("lead_id"), "lead_id")
    if not exported_ids.is_small:
        matched_ids = shuffle_join_by_lead(
            target.select("lead_id"), exported_ids.table.distinct(), "left_semi"
        )
        exported_ids = LookupTable(checkpoint_result(matched_ids), "lead_id")
    affected = (
        exported_ids.join(target, "left_semi") if exported_ids.is_small else target
    )
    row_version = F.struct("exported_at", F.struct(*VALUE_COLUMNS).alias("values"))
    existing = affected.select("lead_id", "merged_in", row_version.alias("old"))
    incoming = get_latest_per_lead(exports).select("lead_id", row_version.alias("new"))
    action = f"""CASE WHEN old IS NULL THEN '{INSERTED}'
                      WHEN new.values = old.values THEN '{UNCHANGED}'
                      ELSE '{UPDATED}' END"""
    return (
        shuffle_join_by_lead(incoming, existing, "left")
        .filter("merged_in IS NULL OR new > old")
        .selectExpr(
            "lead_id",
            "new.values.*",
            "new.exported_at",
            f"{action} AS merge_action",
            "old",
        )
        .selectExpr(
            "* EXCEPT (old)",
            f"if(merge_action = '{UPDATED}', old.values, NULL) AS replaced",
        )
    )
