"""Partition documents into shards of equal row counts, co-locating linked documents. No Python runs on executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.llm.documents import DOCUMENT_KEY, select_keyed_text
from leadfunnel.llm.groups import with_group_totals
from leadfunnel.llm.label_propagation import shard_capacity, propagate_labels
from leadfunnel.operators.joins import LookupTable, salted_join
from leadfunnel.operators.ranking import with_row_numbers
from leadfunnel.sources.folders import Folder
from leadfunnel.sources.scratch import create_intermediate_folder, work_folder

# Storage overhead per row for the id and length fields.
_ROW_OVERHEAD_BYTES = 16


def assign_shards(
    docs: DataFrame, n_shards: int, links: DataFrame | None = None, max_steps: int = 20
) -> DataFrame:
    """Return `doc_id`, `size` in bytes, `text_crc32`, and a 0-based `shard` and `slot` within it for each input row.

    Shard row counts differ by at most one. Subject to that constraint, cross-shard links are minimised on a
    best-effort basis. Duplicate texts are always linked to their first occurrence. `links` may add id pairs `a`
    and `b`, such as near duplicates or pages that refer to each other; null and unknown ids in it are ignored. A
    group that is larger than a shard fills one and overflows into the others.

    Null text is treated as empty. Null ids and duplicate rows get their own slots. The result doesn't depend on
    the input partitioning.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    metadata = select_keyed_text(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ).selectExpr(
        *DOCUMENT_KEY,
        f"octet_length(text) + {_ROW_OVERHEAD_BYTES}L AS size",
        "crc32(binary(text)) AS text_crc32",
    )
    output_folder = create_intermediate_folder(docs.sparkSession, "shards")
    with work_folder(docs.sparkSession) as work:
        numbered = with_row_numbers(
            work.write("facts", metadata), DOCUMENT_KEY, "node", after=-1, work=work
        )
        nodes = work.write(
            "nodes",
            with_group_totals(numbered, "text_hash", "node", original=F.min("node")),
        )
        edges = nodes.selectExpr("node AS a", "original AS b")
        if links is not None:
            edges = edges.union(_map_links_to_nodes(links, nodes))

        n_slots = nodes.count()
        assignments = propagate_labels(edges, n_shards, n_slots, max_steps, work)

        # Sort linked rows by shard. Unlinked rows come last, in pseudo-random order, and fill the free slots.
        ordered = nodes.join(assignments, "node", "left").withColumn(
            "shard", F.coalesce("shard", F.lit(n_shards))
        )
        ordered = with_row_numbers(
            ordered, ["shard", "text_hash", "node"], "place", after=-1, work=work
        )
        return output_folder.write(
            "slots", _assign_slots(ordered, assignments, n_shards, n_slots, work)
        )


def _map_links_to_nodes(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace both document ids of each link with the lowest node id of that document."""
    first_nodes = nodes.groupBy("doc_id").agg(F.min("node").alias("node"))
    links = links.selectExpr("bigint(a) AS a", "bigint(b) AS b")
    for join_key, salt_col in ("ab", "ba"):
        joined = salted_join(
            links,
            first_nodes.withColumnRenamed("doc_id", join_key),
            [join_key],
            F.xxhash64(salt_col),
        )
        links = joined.withColumn(join_key, F.col("node")).select("a", "b")
    return links


def _assign_slots(
    ordered: DataFrame,
    assignments: DataFrame,
    n_shards: int,
    n_slots: int,
    work: Folder,
) -> DataFrame:
    """Assign each row a slot through an equi-join with the slot range that contains its row number, `place`."""
    slot_ranges = work.write(
        "stretches", _build_slot_ranges(assignments, n_shards, n_slots)
    )
    block = F.expr(
        f"if(shard < {n_shards}, -1 - shard, place DIV {slot_ranges.first().block_width})"
    )
    return (
        LookupTable(slot_ranges, "block")
        .join(ordered.withColumn("block", block).drop("shard"), "inner")
        .filter("start <= place AND place < start + length")
        .selectExpr(
            "doc_id",
            "size",
            "text_crc32",
            "shard",
            "first_slot + place - start AS slot",
        )
    )


def _build_slot_ranges(
    assignments: DataFrame, n_shards: int, n_slots: int
) -> DataFrame:
    """Split the row numbers into two ranges per shard: all linked-row ranges first, then all free-slot ranges.

    Each linked range has a unique negative `block`. A free range gets one row for each block of row numbers that
    it overlaps. The block width is the mean free range length, so there are about three rows per shard.
    """
    shards = assignments.sparkSession.range(n_shards).selectExpr(
        "int(id) AS shard", "0 AS load"
    )
    loads = (
        shards.union(assignments.selectExpr("shard", "1"))
        .groupBy("shard")
        .agg(F.sum("load").alias("load"))
    )
    offsets = loads.withColumn(
        "free", shard_capacity("shard", n_shards, n_slots) - F.col("load")
    ).selectExpr(
        "*",
        "sum(load) OVER (ORDER BY shard) - load AS linked_start",
        "sum(load) OVER () + sum(free) OVER (ORDER BY shard) - free AS free_start",
        f"sum(free) OVER () DIV {n_shards} + 1 AS block_width",
    )
    free_blocks = "if(free = 0, array(), sequence(free_start DIV block_width, (free_start + free - 1) DIV block_width))"
    return offsets.selectExpr(
        "*", f"explode(array_append({free_blocks}, -1L - shard)) AS block"
    ).selectExpr(
        "block",
        "block_width",
        "shard",
        "if(block < 0, linked_start, free_start) AS start",
        "if(block < 0, load, free) AS length",
        "if(block < 0, 0, load) AS first_slot",
    )
