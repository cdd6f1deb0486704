"""Estimate the probability of closing from each stage, using an absorbing Markov chain per source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadfunnel.operators.joins import shuffle_join_by_lead
from leadfunnel.schema import CLOSED_ORDER, FIRST_ORDER

_LOST_STATE = 0
_STATES = range(_LOST_STATE, CLOSED_ORDER + 1)
_OPEN_STAGES = range(FIRST_ORDER, CLOSED_ORDER)


def stage_close_probability(
    leads: DataFrame, history: DataFrame, unfinished: DataFrame | None = None
) -> DataFrame:
    """Return the lead count and close probability for each source and open stage.

    A lead's path ends at its first close; all other paths end as lost. Each transition, including skips and
    backward steps, is weighted by its distinct lead count, so a lead that cycles can't dominate the chain.

    Leads in `unfinished` are censored: their observed transitions count, but they never transition to lost.
    """
    masks = _build_transition_masks(history)
    if unfinished is not None:
        lost_mask = sum(
            1 << _transition_bit(stage, _LOST_STATE) for stage in _OPEN_STAGES
        )
        flagged = shuffle_join_by_lead(
            masks, unfinished.selectExpr("lead_id", f"{lost_mask} AS not_made"), "left"
        )
        masks = flagged.selectExpr("lead_id", "moves & ~nvl(not_made, 0) AS moves")
    transition_aggs = {
        _transition_column(
            stage, target
        ): f"sum(bit_get(moves, {_transition_bit(stage, target)}))"
        for stage in _OPEN_STAGES
        for target in _STATES
        if target != stage
    }
    visit_aggs = {
        f"leads_{stage}": f"count_if(moves & {sum(1 << _transition_bit(stage, target) for target in _STATES)} != 0)"
        for stage in _OPEN_STAGES
    }
    chains = (
        shuffle_join_by_lead(leads, masks)
        .groupBy("lead_source")
        .agg(
            *(
                F.expr(f"{sql} AS {name}")
                for name, sql in (transition_aggs | visit_aggs).items()
            )
        )
    )
    for stage in _OPEN_STAGES:
        chains = _eliminate_state(chains, stage)

    def build_stage_sql(stage: int) -> str:
        closed_col = _transition_column(stage, CLOSED_ORDER)
        lost_col = _transition_column(stage, _LOST_STATE)
        return f"{stage}Y, leads_{stage}, try_divide({closed_col}, {closed_col} + {lost_col})"

    stack_sql = (
        f"stack({len(_OPEN_STAGES)}, {', '.join(map(build_stage_sql, _OPEN_STAGES))})"
    )
    return chains.selectExpr(
        "lead_source", f"{stack_sql} AS (stage_order, leads, close_probability)"
    ).filter("leads > 0")


def _build_transition_masks(history: DataFrame) -> DataFrame:
    """Return one row per lead with a `moves` bitmask of the distinct transitions on its path.

    Rows are deduplicated by date and stage first, so the date range bounds each window partition even under skew.
    """
    lead_window = Window.partitionBy("lead_id").orderBy("entry_date", "stage_order")
    return (
        history.filter(F.col("stage_order").between(FIRST_ORDER, CLOSED_ORDER))
        .select("lead_id", "entry_date", "stage_order")
        .distinct()
        .withColumns(
            {
                "target": F.lead("stage_order", 1, _LOST_STATE).over(lead_window),
                "furthest": F.max("stage_order").over(lead_window),
            }
        )
        .filter(f"furthest < {CLOSED_ORDER} AND target != stage_order")
        .groupBy("lead_id")
        .agg(
            F.expr(
                f"bit_or(shiftleft(1, stage_order * {len(_STATES)} + target)) AS moves"
            )
        )
    )


def _eliminate_state(chains: DataFrame, stage: int) -> DataFrame:
    """Redistribute transitions into `stage` over its successors. All lower stages must already be eliminated.

    Self-loops are dropped, as they don't affect absorption probabilities. After the last stage, only transitions
    to closed and lost remain. No subtraction is used, so a zero close probability stays exactly 0.
    """
    successors = [state for state in _STATES if state == _LOST_STATE or state > stage]
    outflow_sql = " + ".join(_transition_column(stage, target) for target in successors)
    return chains.withColumns(
        {
            _transition_column(origin, target): F.expr(
                f"{_transition_column(origin, target)} + "
                f"{_transition_column(origin, stage)} * nvl(try_divide({_transition_column(stage, target)}, {outflow_sql}), 0)"
            )
            for origin in _OPEN_STAGES
            for target in successors
            if origin not in (stage, target)
        }
    )


def _transition_column(origin: int, target: int) -> str:
    return f"from_{origin}_to_{target}"


def _transition_bit(origin: int, target: int) -> int:
    return origin * len(_STATES) + target
