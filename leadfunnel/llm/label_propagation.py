"""Balanced label propagation (based on Ugander and Backstrom, 2013), using only DataFrame operations.

In each step, every node counts its neighbours per shard and proposes a move to the shard with the most. Moves are
then admitted in order of decreasing gain, under quotas that keep each shard within its capacity. Loads and quotas
are DataFrames too, so only two rows of totals are collected to the driver per step, regardless of the shard count.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leadfunnel.operators.joins import salted_join
from leadfunnel.sources.folders import Folder

# Nodes that propose the same move are salted into buckets (`lane`) of at most roughly this size, which bounds the
# window partitions regardless of shard size.
_NODES_PER_LANE = 100_000
_LANE = ["towards_smaller", "shard", "target", "gain", "lane"]


def shard_capacity(shard_col: str, n_shards: int, n_slots: int) -> Column:
    """Return the capacity of the shard in `shard_col`: an even split of `n_slots`, differing by at most one."""
    per_shard, remainder = divmod(n_slots, n_shards)
    return F.expr(f"{per_shard}L + int({shard_col} < {remainder})")


def propagate_labels(
    links: DataFrame, n_shards: int, n_slots: int, max_steps: int, work: Folder
) -> DataFrame:
    """Assign each `node` of the links (`a`, `b`) to a `shard`, keeping the edge cut small within `shard_capacity`.

    Node ids are integers below `n_slots`, and each node starts in shard `node % n_shards`. Iteration stops when no
    move is possible, after two steps without improvement, or after `max_steps`. Returns the best assignment found.
    """
    # Add a self-loop to every node, so that one join fetches its own shard along with those of its neighbours.
    edges_expr = "inline(array(struct(a, b), struct(b AS a, a AS b), struct(a, a AS b), struct(b AS a, b)))"
    edges = work.write(
        "edges",
        links.filter("a <> b").selectExpr(edges_expr).toDF("node", "other").distinct(),
    )
    shards = edges.filter("node = other").selectExpr(
        "node", f"int(node % {n_shards}) AS shard"
    )
    salt = F.pmod(F.xxhash64("node"), F.lit(n_slots // n_shards // _NODES_PER_LANE + 1))

    # Two neighbours moving in the same step would just swap shards. To avoid this oscillation, alternate between
    # moves towards a smaller node id and all other moves.
    best, towards_smaller = None, True
    for step in count():
        proposals = work.write(
            f"wishes_{step}", _propose_moves(edges, shards).withColumn("lane", salt)
        )
        quotas = work.write(
            f"quotas_{step}",
            _compute_move_quotas(
                proposals, shard_capacity("target", n_shards, n_slots)
            ),
        )
        aggregations = (F.sum(name).alias(name) for name in ("cut", "asked", "quota"))
        direction_totals = (
            quotas.groupBy("towards_smaller").agg(*aggregations).collect()
        )
        cut_size = sum(row.cut for row in direction_totals)
        if best is None or cut_size < best[0]:
            best = cut_size, step, proposals.select("node", "shard")
        feasible_directions = [row for row in direction_totals if row.quota]
        if not feasible_directions or step >= min(max_steps, best[1] + 2):
            return best[2]

        direction = max(
            feasible_directions, key=lambda row: row.towards_smaller == towards_smaller
        )
        is_moving = (F.col("target") != F.col("shard")) & (
            F.col("towards_smaller") == direction.towards_smaller
        )
        if direction.quota == direction.asked:
            shards = _apply_moves(proposals, is_moving)
        else:
            admitted = _admit_moves(
                proposals.filter(is_moving), quotas.filter(is_moving)
            )
            shards = (
                proposals.filter(~is_moving).select("node", "shard").union(admitted)
            )
        towards_smaller = not direction.towards_smaller


def _propose_moves(edges: DataFrame, shards: DataFrame) -> DataFrame:
    """Return each node's `shard`, number of `cut` edges, preferred `target` shard and the `gain` from moving there."""
    neighbours = salted_join(
        edges, shards.withColumnRenamed("node", "other"), ["other"], F.xxhash64("node")
    )
    votes = neighbours.groupBy("node", "shard").agg(
        F.expr("count_if(other <> node) AS votes"),
        F.expr("bool_or(other = node) AS is_own"),
        F.min("other").alias("smallest"),
    )
    return (
        votes.groupBy("node")
        .agg(
            F.expr("max(shard) FILTER (WHERE is_own) AS own_shard"),
            F.expr("max(votes) FILTER (WHERE is_own) AS own_votes"),
            F.sum("votes").alias("degree"),
            F.expr(
                "max(struct(votes, is_own, -smallest AS seniority, shard)) AS choice"
            ),
        )
        .selectExpr(
            "node",
            "own_shard AS shard",
            "degree - own_votes AS cut",
            "choice.shard AS target",
            "choice.votes - own_votes AS gain",
            "-choice.seniority < node AS towards_smaller",
        )
    )


def _compute_move_quotas(proposals: DataFrame, target_capacity: Column) -> DataFrame:
    """Return each lane's number of `cut` edges, proposed moves (`asked`) and allowed moves (`quota`).

    A move is allowed if it is offset by one in the opposite direction, or if the target has spare capacity. Each node
    is also counted under its current shard (`residents`), so that a single window per target covers that shard's
    incoming moves, outgoing moves and load.
    """
    stacked = proposals.selectExpr(
        "towards_smaller",
        """stack(
            2,
            shard, target, gain, lane, cut, int(target <> shard), 0,
            target, shard, 0L, 0L, 0L, 0, 1
        ) AS (shard, target, gain, lane, cut, asked, residents)""",
    )
    lane_totals = stacked.groupBy(_LANE).agg(
        *(F.sum(name).alias(name) for name in ("cut", "asked", "residents"))
    )
    direction_window = Window.partitionBy("target", "towards_smaller")
    move_window = Window.partitionBy("target", "towards_smaller", "shard")

    def allocate(demand_col: str, supply: Column, window: WindowSpec) -> Column:
        prior_demand = F.sum(demand_col).over(
            window.orderBy(F.desc("gain"), "shard", "lane")
        ) - F.col(demand_col)
        return F.least(demand_col, F.greatest(supply - prior_demand, F.lit(0)))

    return (
        lane_totals.withColumn(
            "room",
            target_capacity - F.sum("residents").over(Window.partitionBy("target")),
        )
        .withColumn(
            "traded",
            allocate("asked", F.sum("residents").over(move_window), move_window),
        )
        .withColumn("waiting", F.col("asked") - F.col("traded"))
        .select(
            *_LANE,
            "cut",
            "asked",
            (
                F.col("traded") + allocate("waiting", F.col("room"), direction_window)
            ).alias("quota"),
        )
    )


def _admit_moves(proposals: DataFrame, quotas: DataFrame) -> DataFrame:
    """Apply the proposed moves of each lane in node id order, up to the lane's quota."""
    with_quota = proposals.join(quotas.select(*_LANE, "quota").hint("merge"), _LANE)
    return _apply_moves(
        with_quota,
        F.row_number().over(Window.partitionBy(_LANE).orderBy("node"))
        <= F.col("quota"),
    )


def _apply_moves(proposals: DataFrame, is_admitted: Column) -> DataFrame:
    return proposals.select(
        "node",
        F.when(is_admitted, F.col("target")).otherwise(F.col("shard")).alias("shard"),
    )
