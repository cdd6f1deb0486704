"""Near-duplicate detection: an exact Jaccard self-join on word shingles, followed by connected components.

1. Documents with identical shingle sets are deduplicated into one node.
2. The PartEnum signatures of all sets are shuffled, without their texts, to find the shared signatures.
3. A set with enough shared signatures is a candidate, and its rarest shared signatures are its probes (prefix
   filtering). Any two similar sets have a probe in common.
4. Each candidate is compared with one leader, which links most of a large group in linear time.
5. All other pairs with a common probe are compared in tiles of bounded size, which emit only spanning links.

The result is exact, and the full list of pairs is never materialized. Only a large group of sets just below the
similarity threshold takes quadratic time, and that work is distributed over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadfunnel.llm.batches import apply_text_udf, iter_text_chunks, to_struct_array
from leadfunnel.llm.components import connected_components
from leadfunnel.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_text,
    semi_join_documents,
    join_document_results,
    anti_join_documents,
)
from leadfunnel.llm.groups import with_group_totals
from leadfunnel.llm.partenum import PartEnum
from leadfunnel.llm.shared_keys import find_shared_keys
from leadfunnel.llm.tiles import count_similar_rows, find_spanning_links
from leadfunnel.operators.joins import salted_join
from leadfunnel.sources.folders import Folder
from leadfunnel.sources.scratch import create_intermediate_folder, work_folder

# Signatures are shuffled with a single integer id per document. Id collisions only add false-positive candidates.
_DOCUMENT_ID_EXPR = "nvl(doc_id, text_hash)"
_DOCUMENT_ORDER = "struct(doc_id IS NULL AS has_no_id, doc_id, text_hash)"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    count_links: bool = False,
) -> DataFrame:
    """Assign each document to a group of near duplicates.

    Returns one row per input row: `doc_id`, `text_hash`, `n_shingles`, `component_id`, `component_size`, `is_first`.

    Texts are split on ASCII whitespace, and A to Z are lowercased. Two documents are linked if the Jaccard similarity
    of their shingle sets is at least `min_percent`. `component_id` is the smallest id in the connected component,
    `component_size` is the component's row count, and `is_first` flags the document with that id. `count_links` adds
    `n_links`, the number of other rows linked to the document, which takes quadratic time in a large group.

    A text shorter than `shingle_words` is a single shingle. A null or blank text has no shingles and no links. Null
    ids sort last, texts with the same id are ordered by hash, and duplicate rows get the same result.
    """
    scheme = PartEnum(shingle_words, min_percent)
    texts = select_keyed_text(docs)
    output_folder = create_intermediate_folder(docs.sparkSession, "similar-groups")
    with work_folder(docs.sparkSession) as work:
        shingle_stats = work.write("documents", _compute_shingle_stats(texts, scheme))
        sets = work.write("sets", _deduplicate_shingle_sets(shingle_stats))
        probes = _select_probes(texts, sets, scheme, work)
        candidates = _compare_with_leaders(texts, sets, probes, scheme, work)
        links = candidates.selectExpr("node AS a", "label AS b").union(
            find_spanning_links(candidates, scheme, work)
        )

        sets_with_root = sets.join(
            connected_components(links, work), "node", "left"
        ).selectExpr("digest", "node", "nvl(root, node) AS root", "first", "n_rows")
        if count_links:
            sets_with_root = sets_with_root.join(
                count_similar_rows(candidates, scheme, work.child("counts")),
                "node",
                "left",
            )
        components = with_group_totals(
            sets_with_root, "root", "node", winner=F.min("first"), size=F.sum("n_rows")
        )
        groups = salted_join(
            shingle_stats, components, ["digest"], F.xxhash64(*DOCUMENT_KEY), "left"
        ).selectExpr(
            *DOCUMENT_KEY,
            "n_shingles",
            "nvl(winner.doc_id, doc_id) AS component_id",
            "nvl(size, 1) AS component_size",
            f"winner IS NULL OR winner = {_DOCUMENT_ORDER} AS is_first",
            *(
                ["nvl(n_rows, 1) - 1 + nvl(similar_rows, 0) AS n_links"]
                if count_links
                else []
            ),
        )
        return output_folder.write("groups", groups)


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep one row, with all columns, for the first document of each group from `find_near_duplicate_groups`.

    Rows without words belong to no group and are all kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, min_percent)
    row_counts = (
        groups.filter("component_size > 1").groupBy(*DOCUMENT_KEY, "is_first").count()
    )
    unique_docs = anti_join_documents(
        docs, row_counts.filter("NOT is_first OR count > 1")
    )
    duplicated_first_keys = row_counts.filter("is_first AND count > 1")
    if duplicated_first_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_documents(docs, duplicated_first_keys).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _compute_shingle_stats(texts: DataFrame, scheme: PartEnum) -> DataFrame:
    def compute_stats(chunk: pa.Array) -> pa.Array:
        values, bounds = scheme.shingle_sets(chunk)
        min_shared = scheme.shared_at_least(np.diff(bounds))
        digests = [
            xxhash.xxh3_128_digest(values[start:stop])
            for start, stop in pairwise(bounds)
        ]
        return to_struct_array(
            n_shingles=np.diff(bounds),
            digest=pa.array(digests, pa.binary()),
            needed_if_even=min_shared[:, 0].copy(),
            needed_if_odd=min_shared[:, 1].copy(),
        )

    result_type = (
        "n_shingles long, digest binary, needed_if_even long, needed_if_odd long"
    )
    stats = apply_text_udf("text", result_type, lambda: compute_stats)
    return texts.select(*DOCUMENT_KEY, stats.alias("facts")).select(
        *DOCUMENT_KEY, "facts.*"
    )


def _deduplicate_shingle_sets(shingle_stats: DataFrame) -> DataFrame:
    return (
        shingle_stats.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "needed_if_even", "needed_if_odd")
        .agg(F.expr(f"min({_DOCUMENT_ORDER}) AS first"), F.count("*").alias("n_rows"))
        .select(
            "*",
            "first.doc_id",
            "first.text_hash",
            F.monotonically_increasing_id().alias("node"),
        )
    )


def _select_probes(
    texts: DataFrame, sets: DataFrame, scheme: PartEnum, work: Folder
) -> DataFrame:
    """Return the `probes` of each candidate `node` and its `leader`, the most representative set with one of them.

    This is prefix filtering: with signatures ordered from rarest to most common, if two sets share `needed`
    signatures, the rarest of those is not among the last `needed` - 1 of either set.
    """

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["text"]):
                signatures, row_indices = scheme.signatures(scheme.shingle_sets(chunk))
                yield signatures, batch["owner"][rows].to_numpy()[row_indices]

    n_shingles = sets.selectExpr("sum(n_shingles * n_rows)").first()[0] or 0
    sorted_texts = texts.sortWithinPartitions(DOCUMENT_KEY).selectExpr(
        f"{_DOCUMENT_ID_EXPR} AS owner", "text"
    )
    shared_signatures = find_shared_keys(
        sorted_texts, generate_signatures, expected_keys=n_shingles
    )
    owners = sets.selectExpr(
        f"{_DOCUMENT_ID_EXPR} AS owner", "node", "needed_if_even", "needed_if_odd"
    )
    candidate_signatures = work.write(
        "shared_signatures",
        shared_signatures.join(owners.hint("shuffle_hash"), "owner")
        .withColumn("band", F.expr("key & 1"))
        .withColumn("needed", F.expr("if(band = 0, needed_if_even, needed_if_odd)"))
        .groupBy("owner", "node", "band", "needed")
        .agg(F.collect_set("key").alias("signatures"))
        .filter("size(signatures) >= needed")
        .selectExpr("node", "band", "needed", "explode(signatures) AS signature"),
    )

    node_band_window = Window.partitionBy("node", "band")
    rarest_signatures = work.write(
        "rarest_signatures",
        with_group_totals(
            candidate_signatures, "signature", "node", n_sets=F.count("*")
        )
        .filter("n_sets > 1")
        .withColumn("spare", F.count("*").over(node_band_window) - F.col("needed"))
        .withColumn(
            "rarer",
            F.row_number().over(node_band_window.orderBy("n_sets", "signature")) - 1,
        )
        .filter("rarer <= spare")
        .select("node", "signature", "spare"),
    )
    probe_stats = with_group_totals(
        rarest_signatures,
        "signature",
        "node",
        n_sets=F.count("*"),
        best=F.max(F.struct("spare", "node")),
    )
    per_node = probe_stats.filter("n_sets > 1").groupBy("node")
    return work.write(
        "probes",
        per_node.agg(
            F.collect_list("signature").alias("probes"),
            F.max("best")["node"].alias("leader"),
        ),
    )


def _compare_with_leaders(
    texts: DataFrame, sets: DataFrame, probes: DataFrame, scheme: PartEnum, work: Folder
) -> DataFrame:
    """Compare each candidate with its leader and return the candidates with their texts.

    `label` is the leader if the set is similar to it, and otherwise the set's own node. `region` is the leader's own
    leader, which is the same for most sets in a group of near duplicates.
    """

    def is_similar(follower_texts: pa.Array, leader_texts: pa.Array) -> pa.Array:
        results = []
        for rows, chunk in iter_text_chunks(follower_texts):
            left = scheme.shingle_sets(chunk)
            right = scheme.shingle_sets(leader_texts[rows])
            pairs = zip(
                np.split(left.values, left.bounds[1:-1]),
                np.split(right.values, right.bounds[1:-1]),
            )
            intersection_sizes = np.array(
                [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
            )
            results.append(
                scheme.are_similar(
                    intersection_sizes, np.diff(left.bounds), np.diff(right.bounds)
                )
            )
        return pa.array(np.concatenate(results))

    candidate_keys = probes.join(sets, "node").select(
        *DOCUMENT_KEY, "node", "leader", "n_rows"
    )
    joined, result_col = join_document_results(
        texts, work.write("wanted", candidate_keys), "inner"
    )
    matched_texts = joined.select(f"{result_col}.*", "text").drop(*DOCUMENT_KEY)
    candidates = work.write("candidate_texts", matched_texts.dropDuplicates(["node"]))

    leaders = candidates.selectExpr(
        "node AS leader", "leader AS region", "text AS leader_text"
    )
    followers = (
        salted_join(
            candidates.filter("node <> leader"), leaders, ["leader"], F.xxhash64("node")
        )
        .withColumn(
            "is_linked", F.arrow_udf(is_similar, "boolean")("text", "leader_text")
        )
        .drop("leader_text")
    )
    self_leaders = candidates.filter("node = leader").selectExpr(
        "*", "node AS region", "true AS is_linked"
    )
    compared = followers.unionByName(self_leaders).join(probes.drop("leader"), "node")
    label_expr = "if(is_linked, leader, node) AS label"
    size_expr = "octet_length(text) AS text_bytes"
    return work.write(
        "candidates",
        compared.selectExpr(
            "node", label_expr, "region", "n_rows", "probes", "text", size_expr
        ),
    )
