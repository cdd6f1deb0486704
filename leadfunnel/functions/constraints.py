"""Column constraints as expressions, so that a whole table can be validated in a single scan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadfunnel.schema import TableSpec

# Rejection reason for a history record that references a nonexistent lead.
UNKNOWN_LEAD_REASON = "lead_id:foreign_key"


class ConstraintRule(NamedTuple):
    """A named constraint on one column. `broken` is true for rows that violate it."""

    column: str
    name: str
    broken: Column


def build_constraint_rules(
    spec: TableSpec, column_exprs: Mapping[str, Column] | None = None
) -> list[ConstraintRule]:
    """Build a table's not-null, max-length and enum rules, applied to its columns or to `column_exprs` if given."""
    column_exprs = column_exprs or {name: F.col(name) for name in spec.columns}
    return [
        *(
            ConstraintRule(name, "not_null", column_exprs[name].isNull())
            for name in spec.required
        ),
        *(
            ConstraintRule(
                name, "max_length", F.length(column_exprs[name]) > max_length
            )
            for name, max_length in spec.max_lengths.items()
        ),
        *(
            ConstraintRule(name, "enum", ~column_exprs[name].isin(*allowed))
            for name, allowed in spec.allowed_values.items()
        ),
    ]


def rejection_reason(rules: Iterable[ConstraintRule]) -> Column:
    """Every rule that a row breaks, like "lead_id:max_length converted:enum"; null for a sound row."""
    violations = [F.when(rule.broken, f"{rule.column}:{rule.name}") for rule in rules]
    return F.nullif(F.concat_ws(" ", *violations), F.lit(""))
