"""Verify Jaccard join candidates exactly in tiles (pairs of blocks), without materialising candidate pairs.

A candidate has a `node`, a `text` of size `text_bytes`, its `probes` and `n_rows`, the number of rows it represents.
Candidates with the same `label` are already connected, and those in the same `region` tend to share probes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from leadfunnel.llm.batches import segment_sums
from leadfunnel.llm.groups import with_group_totals
from leadfunnel.llm.partenum import PartEnum
from leadfunnel.operators.joins import salted_join
from leadfunnel.sources.folders import Folder

_BLOCK_BYTES = 600_000
# Overhead added to each set's text size, which limits the number of tiny sets in a block.
_SET_OVERHEAD_BYTES = 300


def find_spanning_links(
    candidates: DataFrame, scheme: PartEnum, work: Folder
) -> DataFrame:
    """Return enough edges between labels `a` and `b` to connect all similar sets, at most one per set and tile."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        roots = labels.copy()
        for _, is_similar in _compare_tile(tile, scheme):
            roots[np.isin(roots, roots[is_similar])] = roots[is_similar].min()
            if roots.min() == roots.max():
                break
        return pa.table({"a": labels, "b": roots}).filter(labels != roots)

    return _group_into_tiles(candidates, work).applyInArrow(
        find_tile_links, "a long, b long"
    )


def count_similar_rows(
    candidates: DataFrame, scheme: PartEnum, work: Folder
) -> DataFrame:
    """Return `similar_rows` for each `node`: the total row count of all other sets that are similar to it."""

    def count_tile(tile: pa.Table) -> pa.Table:
        n_rows = tile["n_rows"].to_numpy()
        is_low = tile["is_low"].to_numpy()
        totals = np.zeros(len(tile), np.int64)
        for row, is_similar in _compare_tile(tile, scheme):
            is_match = is_similar & (
                np.arange(len(tile)) > row if is_low.all() else is_low != is_low[row]
            )
            totals[row] += n_rows[is_match].sum()
            totals[is_match] += n_rows[row]
        return pa.table({"node": tile["node"], "rows": totals})

    tile_counts = _group_into_tiles(
        candidates.withColumn("label", F.col("node")), work
    ).applyInArrow(count_tile, "node long, rows long")
    return tile_counts.groupBy("node").agg(F.sum("rows").alias("similar_rows"))


def _group_into_tiles(candidates: DataFrame, work: Folder) -> GroupedData:
    """Group the sets so that any two with a shared probe and different labels are compared in exactly one tile.

    A label large enough to fill a block forms its own `family`; all other sets form one family per region. Families
    are hash-partitioned into blocks. A set is replicated to the tiles that pair its block with the blocks of each
    family in which it shares a probe with another label. This avoids self-joining a large, already connected group.
    """
    set_sizes = candidates.withColumn(
        "bytes", F.col("text_bytes") + _SET_OVERHEAD_BYTES
    ).drop("text")
    label_sizes = with_group_totals(
        set_sizes, "label", "node", label_bytes=F.sum("bytes")
    )
    family = F.expr(f"if(label_bytes >= {_BLOCK_BYTES}, label, -1 - region)")
    family_sizes = with_group_totals(
        label_sizes.withColumn("family", family),
        "family",
        "node",
        family_bytes=F.sum("bytes"),
    )
    n_blocks_expr = f"ceil(family_bytes / {_BLOCK_BYTES}) AS blocks"
    probes = work.write(
        "probing",
        family_sizes.selectExpr(
            "node", "label", "family", n_blocks_expr, "explode(probes) AS signature"
        ),
    )

    signature_families = (
        probes.selectExpr(
            "signature", "label", "family AS other_family", "blocks AS other_blocks"
        )
        .groupBy("signature", "other_family", "other_blocks")
        .agg(
            F.min("label").alias("lowest_label"), F.max("label").alias("highest_label")
        )
    )
    tile_assignments = (
        salted_join(probes, signature_families, ["signature"], F.xxhash64("node"))
        .filter("label <> lowest_label OR label <> highest_label")
        .select("node", "family", "blocks", "other_family", "other_blocks")
        .distinct()
        .selectExpr("*", "explode(sequence(0, other_blocks - 1)) AS other_block")
        .selectExpr(
            "node",
            "struct(family, pmod(xxhash64(node), blocks) AS block) AS own",
            "struct(other_family AS family, other_block AS block) AS other",
        )
        .selectExpr(
            "node",
            "least(own, other) AS low",
            "greatest(own, other) AS high",
            "own <= other AS is_low",
        )
    )
    return tile_assignments.join(
        candidates.select("node", "label", "n_rows", "text"), "node"
    ).groupBy("low", "high")


def _compare_tile(tile: pa.Table, scheme: PartEnum) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index on the smaller side of a tile with a mask of all the tile's sets that are similar to it."""
    shingles = scheme.shingle_sets(tile["text"].combine_chunks())
    unique_shingles, shingle_ids = np.unique(shingles.values, return_inverse=True)
    sizes = np.diff(shingles.bounds)
    is_low = tile["is_low"].to_numpy()
    is_in_row = np.zeros(len(unique_shingles), bool)
    for row in min(
        filter(len, (np.flatnonzero(is_low), np.flatnonzero(~is_low))), key=len
    ):
        row_shingle_ids = shingle_ids[shingles.bounds[row] : shingles.bounds[row + 1]]
        is_in_row[row_shingle_ids] = True
        yield row, scheme.are_similar(
            segment_sums(is_in_row[shingle_ids], shingles.bounds), sizes, sizes[row]
        )
        is_in_row[row_shingle_ids] = False
