"""Build a distributed suffix array and longest common prefix (LCP) array over many integer sequences.

The input is a single table of `position`, `symbol`, `start` and `end`. Positions are unique and consecutive
within a sequence, which covers the half-open range [`start`, `end`). A task holds at most one sequence or one
fixed-size block of the array in memory, however often a symbol or a run of symbols repeats.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadfunnel.operators.joins import salted_join
from leadfunnel.operators.ranking import with_row_numbers
from leadfunnel.sources.folders import Folder

# Doubling is local to a sequence and cheap, whereas ranking needs a global sort. Prefixes are therefore doubled
# until they consist of eight ranks before being re-ranked.
_DOUBLINGS_PER_RANKING = 3
_SUFFIXES_PER_BLOCK = 20_000
_BLOCKS_PER_MERGE = 200


def build_suffix_array(symbols: DataFrame, work: Folder) -> DataFrame:
    """Return each suffix's 0-based `index` in sort order, its `position`, and its `lcp` with the previous suffix.

    Ties are broken by position. `symbols` is read several times, so it should be materialised.
    """
    sort_keys, offsets = _run_prefix_doubling(symbols, work)
    sorted_suffixes = with_row_numbers(
        sort_keys, ["sort_key", "position"], "index", after=-1, work=work
    )
    lcp_bounds = work.write("lcp_bounds", _compute_lcp_bounds(sorted_suffixes, offsets))
    is_unresolved = F.col("at_least") < F.col("at_most")
    resolved = lcp_bounds.filter(~is_unresolved).selectExpr(
        "index", "position", "at_least AS lcp"
    )
    return resolved.unionByName(
        _compute_exact_lcp(lcp_bounds.filter(is_unresolved), symbols)
    )


def longest_earlier_repeats(
    suffixes: DataFrame, n_suffixes: int, work: Folder
) -> DataFrame:
    """Return the `length` of the longest previous factor (LPF) at each `position` that has one.

    The LPF is the longest substring starting at a position that also starts at a smaller position. Suffixes that
    share a prefix form nested LCP intervals, and the LPF length is the depth of the innermost interval in which
    the suffix isn't the earliest. Each block of the array resolves the intervals it fully contains. About one
    suffix per interval that reaches a block boundary stays unresolved and is merged into the next level.
    """
    resolved_dfs, block_size = [], _SUFFIXES_PER_BLOCK
    while True:
        is_single_block = block_size >= n_suffixes
        level_df = work.write(
            f"intervals_{block_size}",
            _resolve_blocks(suffixes, block_size, is_single_block),
        )
        resolved_dfs.append(
            level_df.filter("is_settled AND lcp > 0").selectExpr(
                "position", "lcp AS length"
            )
        )
        if is_single_block:
            return reduce(DataFrame.union, resolved_dfs)
        suffixes = level_df.filter("NOT is_settled")
        block_size = block_size * _BLOCKS_PER_MERGE


def _run_prefix_doubling(
    symbols: DataFrame, work: Folder
) -> tuple[DataFrame, list[int]]:
    """Use prefix doubling to give every suffix a compact `sort_key` that preserves lexicographic order.

    Element `k` of a key is the rank of the suffix's symbols from `offsets[k]` up to `offsets[k + 1]`; the offsets
    are also returned. A sequence is excluded from further iterations once the prefix length reaches its length.
    """
    max_length = symbols.selectExpr("max(end - start)").first()[0] or 0
    sequence_window = Window.partitionBy("end").orderBy("position")
    ranked = symbols.selectExpr(
        "position", "start", "end", "symbol AS rank", "array(symbol) AS sort_key"
    )
    finished_dfs, offsets, prefix_len = [], [0, 1], 1
    while True:
        doubled = ranked.withColumn("prefix", F.array("rank")).drop("rank")
        offsets += [
            prefix_len * n_ranks for n_ranks in range(2, 2**_DOUBLINGS_PER_RANKING + 1)
        ]
        for _ in range(_DOUBLINGS_PER_RANKING):
            second_half = F.coalesce(
                F.lead("prefix", prefix_len).over(sequence_window), F.array()
            )
            doubled, prefix_len = (
                doubled.withColumn("prefix", F.concat("prefix", second_half)),
                2 * prefix_len,
            )
        extended_key = F.concat("sort_key", F.slice("prefix", 2, F.size("prefix")))
        doubled = work.write(
            f"prefixes_{prefix_len}", doubled.withColumn("sort_key", extended_key)
        )

        is_finished = F.col("end") - F.col("start") <= prefix_len
        finished_dfs.append(
            doubled.filter(is_finished).select("position", "end", "sort_key")
        )
        if prefix_len >= max_length:
            return reduce(DataFrame.union, finished_dfs), offsets
        unfinished = doubled.filter(~is_finished)
        # Ranks only need to preserve order, so gaps are fine. Materialise them, as recomputation could change them.
        prefixes = unfinished.select("prefix").distinct().orderBy("prefix")
        ranks = work.write(
            f"ranks_{prefix_len}",
            prefixes.withColumn("rank", F.monotonically_increasing_id()),
        )
        ranked = salted_join(unfinished, ranks, ["prefix"], F.xxhash64("position"))


def _compute_lcp_bounds(sorted_suffixes: DataFrame, offsets: list[int]) -> DataFrame:
    """Compute bounds on each suffix's LCP with its predecessor from the first rank at which their keys differ."""
    predecessors = sorted_suffixes.selectExpr(
        "index + 1 AS index", "struct(position, end, sort_key) AS before"
    )
    mismatch_expr = (
        "zip_with(sort_key, before.sort_key, (own, other) -> NOT own <=> other)"
    )
    pairs = sorted_suffixes.join(predecessors, "index", "left").selectExpr(
        "index",
        "position",
        "end",
        "position - before.position AS distance",
        "least(end - position, nvl(before.end - before.position, 0)) AS shorter",
        f"int(array_position(array_append({mismatch_expr}, true), true)) - 1 AS equal_ranks",
    )
    return pairs.select(
        "index",
        "position",
        "end",
        "distance",
        F.least("shorter", F.get(F.lit(offsets), "equal_ranks")).alias("at_least"),
        F.least("shorter", F.get(F.lit(offsets), F.col("equal_ranks") + 1) - 1).alias(
            "at_most"
        ),
    )


def _compute_exact_lcp(pairs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute the exact LCP within its bounds by comparing symbols.

    Consecutive positions whose predecessors are at the same distance share the same mismatch, so each such chain
    is compared once. This limits the total comparisons to O(n log n) (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    chains = (
        pairs.selectExpr(
            "*",
            "position - row_number() OVER (PARTITION BY end, distance ORDER BY position) AS chain",
        )
        .groupBy("end", "distance", "chain")
        .agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            F.expr("max(position + at_least) AS equal_to"),
            F.expr("min(position + at_most) AS limit"),
        )
    )
    mismatches = (
        chains.selectExpr(
            "first",
            "last",
            "limit",
            "distance",
            "explode(sequence(equal_to, limit)) AS own",
        )
        .withColumn("other", F.col("own") - F.col("distance"))
        .join(
            symbols.selectExpr("position AS own", "symbol AS own_symbol"), "own", "left"
        )
        .join(
            symbols.selectExpr("position AS other", "symbol AS other_symbol"),
            "other",
            "left",
        )
        .filter("own = limit OR own_symbol <> other_symbol")
        .groupBy("first", "last")
        .agg(F.min("own").alias("mismatch"))
        .selectExpr("explode(sequence(first, last)) AS position", "mismatch")
    )
    return pairs.join(mismatches, "position").selectExpr(
        "index", "position", "mismatch - position AS lcp"
    )


def _resolve_blocks(
    suffixes: DataFrame, block_size: int, is_single_block: bool
) -> DataFrame:
    def resolve(block: pa.Table) -> pa.Table:
        return _resolve_block(block, is_single_block)

    blocks = suffixes.selectExpr(
        f"index DIV {block_size} AS block", "index", "position", "lcp"
    ).groupBy("block")
    return blocks.applyInArrow(
        resolve, "index long, position long, lcp long, is_settled boolean"
    )


def _resolve_block(block: pa.Table, is_single_block: bool) -> pa.Table:
    """Resolve each suffix whose neighbour with the longer LCP has a smaller position; that LCP is its LPF length.

    The neighbour replaces it in later comparisons. The outer neighbours of a block's first and last suffix are unknown.
    """
    rows = list(
        zip(
            *block.sort_by("index")
            .select(["index", "position", "lcp"])
            .to_pydict()
            .values()
        )
    )
    sentinel = [(-1, -1, 0)] if is_single_block else []
    resolved, stack = [], []
    for index, position, lcp in sentinel + rows + sentinel:
        while len(stack) > 1:
            (_, left_position, _), (middle_index, middle_position, left_lcp) = stack[
                -2:
            ]
            can_merge_left = left_lcp >= lcp and (
                left_lcp == 0 or left_position < middle_position
            )
            can_merge_right = lcp >= left_lcp and position < middle_position
            if not (can_merge_left or can_merge_right):
                break
            stack.pop()
            resolved.append((middle_index, middle_position, max(left_lcp, lcp), True))
            lcp = min(left_lcp, lcp)
        stack.append((index, position, lcp))
    result = (
        resolved
        if is_single_block
        else resolved + [(*suffix, False) for suffix in stack]
    )
    return pa.table(
        list(map(list, zip(*result))), ["index", "position", "lcp", "is_settled"]
    )
