from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from leadfunnel.llm import tiles
from leadfunnel.llm.jaccard_join import (
    remove_near_duplicates,
    find_near_duplicate_groups,
)
from leadfunnel.llm.partenum import PartEnum
from tests.comparison import bag, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    split_words,
)


def build_shingles(text: str | None, n: int) -> set[tuple]:
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def find_similar_pairs(
    shingle_sets: list[set], threshold_percent: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate texts of varied length with variants above and below any threshold, edit chains, and shared boilerplate."""
    texts = []
    for size in (1, 2, 3, 5, 8, 12, 13, 20, 30, 45, 70, 100, 160, 400):
        base = generate_text(rng, size)
        texts += [
            base,
            base.upper(),
            f" {base}\n",
            base.rpartition(" ")[0],
            f"{base} {generate_text(rng, size // 9)}",
        ]
        texts += [
            apply_random_edits(rng, base, rng.randint(1, 1 + size // 25))
            for _ in range(8)
        ]
    edit_chain = [generate_text(rng, 120)]
    cluster_template = generate_text(rng, 150)
    boilerplate = generate_text(rng, 60)
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts += edit_chain + [
        apply_random_edits(rng, cluster_template, rng.randint(1, 4)) for _ in range(120)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(2, 30))}" for _ in range(60)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [40, 80, 90, 100])
def test_similar_sets_share_guaranteed_minimum_number_of_signatures(percent):
    texts = generate_near_duplicates(random.Random(percent))
    scheme = PartEnum(3, percent)
    hashed_shingles = scheme.shingle_sets(pa.array(texts))
    signatures, row_indices = scheme.signatures(hashed_shingles)
    signatures_by_row = [
        set(signatures[row_indices == row].tolist()) for row in range(len(texts))
    ]
    min_shared = scheme.shared_at_least(np.diff(hashed_shingles.bounds))
    for a, b in find_similar_pairs(
        [build_shingles(text, 3) for text in texts], percent
    ):
        shared_by_band = Counter(
            signature & 1 for signature in signatures_by_row[a] & signatures_by_row[b]
        )
        assert any(
            n >= max(min_shared[a, band], min_shared[b, band])
            for band, n in shared_by_band.items()
        )


@pytest.mark.parametrize(("n", "percent", "block"), [(3, 90, 10_000), (5, 80, 600_000)])
def test_groups_match_all_pairs_reference(spark, monkeypatch, n, percent, block):
    monkeypatch.setattr(tiles, "_BLOCK_BYTES", block)
    texts = [*generate_near_duplicates(random.Random(n)), None, "", " ", "É", "é"]
    shingle_sets, roots = [build_shingles(text, n) for text in texts], list(
        range(len(texts))
    )
    edges = find_similar_pairs(shingle_sets, percent)
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, enumerate(texts)), n, percent, count_links=True
    ).drop("text_hash")
    degrees = Counter(node for edge in edges for node in edge)
    expected = [
        (i, len(shingle_sets[i]), root, roots.count(root), i == root, degrees[i])
        for i, root in enumerate(roots)
    ]
    assert sorted(collect_tuples(groups_df)) == expected


def test_keeps_one_row_per_group_with_edge_case_long_and_frequent_texts(spark):
    rng = random.Random(7)
    long_text = generate_text(rng, 400_000)
    frequent_text = generate_text(rng, 200)
    duplicate_rows = [
        (11, apply_random_edits(rng, long_text, 50)),
        (None, frequent_text),
        *((2000 + n, frequent_text) for n in range(500)),
    ]
    duplicate_rows += [
        (3000 + n, apply_random_edits(rng, frequent_text, 1)) for n in range(500)
    ]
    docs_df = create_documents_df(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (901, ""),
            (10, long_text),
            (20, frequent_text),
            *duplicate_rows,
        ],
    )
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert bag(deduplicated_df.select("doc_id", "text")) == Counter(
        [*set(EDGE_CASE_DOCUMENTS), (901, ""), (10, long_text), (20, frequent_text)]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
