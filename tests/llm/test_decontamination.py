from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from leadfunnel.llm import decontamination
from leadfunnel.llm.alignment import align
from leadfunnel.llm.decontamination import (
    contamination_report,
    find_leaks,
    remove_contaminated,
)
from tests.comparison import bag, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
)

_SEQUENCES = st.lists(st.integers(0, 3), max_size=15)


def reference_score(item: list, passage: list) -> int:
    row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        prev_row, row = row, [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if item_word == passage_word else -1),
                    prev_row[j + 1] - 2,
                    row[j] - 2,
                )
            )
        best_score = max(best_score, *row)
    return best_score


@given(_SEQUENCES, _SEQUENCES)
def test_alignment_matches_smith_waterman_reference(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


@pytest.mark.parametrize(("percent", "block_bytes"), [(50, 1500), (40, 10**6)])
def test_seeded_search_matches_exhaustive_alignment(
    spark, monkeypatch, percent, block_bytes
):
    monkeypatch.setattr(decontamination, "_BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 200)
    rng = random.Random(percent)
    items = [
        generate_text(rng, size)
        for size in (7, 8, 9, 12, 14, 16, 20, 25, 30, 40, 50, 60)
    ]
    texts = []
    for item in items:
        words = item.split()
        variants = [
            apply_random_edits(rng, item, rng.randrange(len(words) // 2 + 2))
            for _ in range(10)
        ]
        variants += [
            " ".join("x" if i % step == step - 1 else w for i, w in enumerate(words))
            for step in (2, 3, 4)
        ]
        variants += [
            " ".join(f"{w} x" if i % 2 else w for i, w in enumerate(words)),
            " ".join(words[::-1]),
        ]
        texts += [
            f"{generate_text(rng, rng.randrange(20))} {variant} {generate_text(rng, rng.randrange(20))}"
            for variant in variants
        ]

    leaks_df = find_leaks(
        create_documents_df(spark, enumerate(texts)),
        create_documents_df(spark, enumerate(items), "item_id"),
        percent,
    )
    expected = [
        (doc_id, item_id, score / (2 * len(item)))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(map(str.split, items))
        if (score := reference_score(item, text.split())) >= 16
        and 100 * score >= min(percent * 2 * len(item), 100 * 40)
    ]
    assert 50 < len(expected) < len(texts) - 30
    assert (
        sorted(collect_tuples(leaks_df.select("doc_id", "item_id", "similarity")))
        == expected
    )


@pytest.mark.parametrize("n_words", [59, 400])
def test_partial_match_of_long_item_requires_score_of_twenty_consecutive_words(
    spark, n_words
):
    rng = random.Random(n_words)
    item = [f"w{n}" for n in range(n_words)]
    excerpts = [item[5:24], item[5:25], item[-20:], item[: (n_words - 1) // 2]]
    excerpts += [
        ["x" if i % 2 else word for i, word in enumerate(item[:size])]
        for size in (75, 77)
    ]
    excerpts += [
        apply_random_edits(rng, " ".join(item[10:50]), n_edits).split()
        for n_edits in range(25)
    ]
    texts = [
        "",
        "w1",
        *(" ".join(["before", *excerpt, "after"]) for excerpt in excerpts),
        " ".join(excerpts[5]),
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, enumerate(texts)),
        create_documents_df(spark, [(1, " ".join(item))], "item_id"),
    )
    scores = [reference_score(item, text.split()) for text in texts]
    assert scores[2:5] == [38, 40, 40]
    assert sorted(collect_tuples(leaks_df.select("doc_id", "similarity"))) == [
        (doc_id, score / (2 * n_words))
        for doc_id, score in enumerate(scores)
        if score >= 40
    ]


def test_detects_leaks_regardless_of_case_punctuation_and_script(spark):
    german = "Die Straße führt, sagt man, über den großen Fluss nach Osten."
    chinese = "小明有三个苹果，吃了一个，还剩几个？"
    rows = [
        (1, "So: " + german.upper().replace(" ", "!!\n").replace(",", "")),
        (2, f"题目{chinese}答案"),
        (3, "Die"),
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, rows),
        create_documents_df(spark, [(7, german), (None, chinese)], "item_id"),
    )
    assert sorted(collect_tuples(leaks_df.drop("text_hash"))) == [
        (1, 7, 1.0, 1, 11),
        (2, None, 1.0, 2, 15),
    ]


def test_short_items_require_full_match_and_lower_min_item_words(spark):
    docs_df = create_documents_df(
        spark,
        [(1, "So who founded old Kaloren?"), (2, "who founded old towns"), (3, "yes")],
    )
    benchmark_df = create_documents_df(
        spark, [(7, "Who founded old Kaloren"), (8, "yes")], "item_id"
    )
    assert find_leaks(docs_df, benchmark_df).isEmpty()
    assert collect_tuples(
        find_leaks(docs_df, benchmark_df, min_item_words=2).drop("text_hash")
    ) == [(1, 7, 1.0, 1, 4)]


def test_removes_duplicated_and_long_contaminated_documents_and_keeps_edge_cases(spark):
    rng = random.Random(3)
    item = generate_text(rng, 30)
    contaminated_rows = [
        (1, f"{generate_text(rng, 400_000)} {item}"),
        (None, item),
        (908, item),
        *[(2, f"{item} end")] * 300,
    ]
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS + contaminated_rows)
    benchmark_df = create_documents_df(
        spark, [(1, item), (1, item), (2, None), (3, ""), (4, "one")], "item_id"
    )
    clean_df = remove_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert bag(clean_df.select("doc_id", "text")) == Counter(EDGE_CASE_DOCUMENTS)
    assert bag(contamination_report(docs_df, benchmark_df)) == Counter(
        [(doc_id, False, 0, 0) for doc_id, _ in EDGE_CASE_DOCUMENTS]
        + [(doc_id, True, 1, 1) for doc_id, _ in contaminated_rows]
    )


@pytest.mark.parametrize(
    ("n_docs", "items"), [(0, ["a b c d e f g h"]), (1, []), (1, [""])]
)
def test_removes_nothing_when_corpus_or_benchmark_is_empty(spark, n_docs, items):
    docs_df = create_documents_df(spark, [(1, "a b c d e f g h")] * n_docs)
    assert (
        remove_contaminated(
            docs_df, create_documents_df(spark, enumerate(items), "item_id")
        ).count()
        == n_docs
    )
