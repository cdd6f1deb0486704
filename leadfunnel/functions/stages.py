"""Conversions between funnel stage names and stage numbers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadfunnel.schema import LEAD_GENERATED, STAGES

_STAGES_BY_ORDER = [LEAD_GENERATED, *STAGES]


def parse_stage(name: Column) -> Column:
    """Map a stage name to its number (0 to 5), ignoring case and surrounding spaces. Unknown names map to null."""
    # Try an exact match first: lowercasing is slow, and most names are already canonical.
    lowercase_names = [stage.lower() for stage in _STAGES_BY_ORDER]
    return F.coalesce(
        _lookup_index(name, _STAGES_BY_ORDER),
        _lookup_index(F.lower(F.trim(name)), lowercase_names),
    )


def stage_name(stage_order: Column) -> Column:
    """Return the canonical name for a stage number (0 to 5)."""
    return F.get(F.lit(_STAGES_BY_ORDER), stage_order)


def stage_column(stage: str) -> str:
    """Return the snake_case column name for a stage in reports pivoted by stage."""
    return re.sub(r"\W+", "_", stage.lower()).strip("_")


def _lookup_index(name: Column, names: list[str]) -> Column:
    map_entries = ", ".join(f"'{key}', {index}Y" for index, key in enumerate(names))
    return F.try_element_at(F.expr(f"map({map_entries})"), name)
