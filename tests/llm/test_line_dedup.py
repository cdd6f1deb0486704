from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import pytest

from leadfunnel.llm import suffix_array
from leadfunnel.llm.line_dedup import (
    deduplicate_lines,
    remove_repeated_lines,
    find_repeated_runs,
)
from tests.comparison import bag, collect_tuples
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(suffix_array, "_SUFFIXES_PER_BLOCK", 7)
    monkeypatch.setattr(suffix_array, "_BLOCKS_PER_MERGE", 16)


def generate_repetitive_sequences(rng: random.Random) -> list[list[int]]:
    """Generate random, single-symbol and periodic sequences, plus slices of them with random suffixes."""
    sequences = [rng.choices(range(3), k=n) for n in (1, 2, 7, 8, 9, 63, 64, 65, 150)]
    sequences += [[0] * 90, [0] * 70 + [1], [1, 2] * 40]
    for _ in range(25):
        source = rng.choice(sequences)
        start = rng.randrange(len(source))
        sequences.append(
            source[start : start + rng.randint(1, 140)]
            + rng.choices(range(5), k=rng.randrange(3))
        )
    rng.shuffle(sequences)
    return sequences


def test_suffix_array_and_lcp_match_naive_sort(spark, output, tiny_blocks):
    sequences = [
        *generate_repetitive_sequences(random.Random(1)),
        [3, 4, 4] * 180 + [0],
    ]
    rows, suffixes = [], []
    for sequence_id, sequence in enumerate(sequences):
        start = sequence_id * 1000
        rows += [
            (start + offset, symbol, start, start + len(sequence))
            for offset, symbol in enumerate(sequence)
        ]
        suffixes += [
            (bytes(sequence[offset:]), start + offset)
            for offset in range(len(sequence))
        ]
    symbols_df = output.write(
        "symbols",
        spark.createDataFrame(rows, "position long, symbol long, start long, end long"),
    )
    suffix_array_df = output.write(
        "built", suffix_array.build_suffix_array(symbols_df, output)
    )

    sorted_suffixes = sorted(suffixes)
    assert sorted(collect_tuples(suffix_array_df)) == [
        (index, position, len(commonprefix([suffix, prev_suffix])))
        for index, ((suffix, position), (prev_suffix, _)) in enumerate(
            zip(sorted_suffixes, [(b"", None), *sorted_suffixes])
        )
    ]
    repeat_lengths = dict(
        collect_tuples(
            suffix_array.longest_earlier_repeats(suffix_array_df, len(rows), output)
        )
    )
    for i, (suffix, position) in enumerate(suffixes):
        length, earlier_suffixes = repeat_lengths.get(position, 0), [
            other for other, _ in suffixes[:i]
        ]
        assert length == 0 or any(
            other.startswith(suffix[:length]) for other in earlier_suffixes
        )
        assert length == len(suffix) or not any(
            other.startswith(suffix[: length + 1]) for other in earlier_suffixes
        )


def brute_force_dedup_lines(
    texts: list[list[str]], min_chars: int, min_documents: int
) -> list[list[str]]:
    """Enumerate every run of lines and remove previously seen runs that reach `min_chars` or contain boilerplate."""
    doc_frequency = Counter(
        line for lines in texts for line in set(lines) if line.strip()
    )
    seen, results = set(), []
    for lines in texts:
        deleted_indices = set()
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                run = "\n".join(lines[start:stop])
                has_boilerplate = any(
                    doc_frequency[line] >= min_documents for line in lines[start:stop]
                )
                if run in seen and (
                    len(run) - run.count("\n") >= min_chars or has_boilerplate
                ):
                    deleted_indices.update(range(start, stop))
                seen.add(run)
        results.append(
            [line for i, line in enumerate(lines) if i not in deleted_indices]
        )
    return results


@pytest.mark.parametrize("min_documents", [30, 1000])
def test_deduplication_matches_brute_force(spark, tiny_blocks, min_documents):
    rng = random.Random(2)
    line_pool = ["", "ab", "é line", "a longer line of thirty chars.", "x\r"]
    texts = [
        [
            line_pool[symbol] if rng.random() > 0.02 else str(rng.random())
            for symbol in sequence
        ]
        for sequence in generate_repetitive_sequences(rng)
    ]
    docs_df = create_documents_df(spark, enumerate(map("\n".join, texts)))
    result_df = deduplicate_lines(docs_df, min_chars=30, min_documents=min_documents)
    assert sorted(collect_tuples(result_df)) == [
        (doc_id, "\n".join(remaining_lines), len(texts[doc_id]) - len(remaining_lines))
        for doc_id, remaining_lines in enumerate(
            brute_force_dedup_lines(texts, 30, min_documents)
        )
    ]


def test_deduplicates_frequent_short_footer_and_keeps_rare_and_blank_lines(spark):
    footer_rows = [
        (n, f"top {n}\n\nown {n}\n \nend {n}\nAll rights reserved.")
        for n in (1, 2, 3, 4, None)
    ]
    rare_line_rows = [(n, f"Yes.\nown {n}\nYes.") for n in (11, 12, 13, 14, 14)]
    expected_stripped = [
        (n, text.removesuffix("\nAll rights reserved."), 1)
        for n, text in footer_rows[1:]
    ]
    expected_unchanged = [(n, text, 0) for n, text in [footer_rows[0], *rare_line_rows]]
    assert bag(
        deduplicate_lines(create_documents_df(spark, footer_rows + rare_line_rows))
    ) == Counter(expected_stripped + expected_unchanged)


def test_repeated_runs_are_maximal_and_exclude_first_occurrence(spark):
    run = "a\n" + "b" * 38 + "\nc"
    rows = [
        (None, run),
        (7, f"x\n{run}\ny\n{run}"),
        (3, f"{run}\nz"),
        (5, "a\n" + "b" * 38),
    ]
    runs_df = find_repeated_runs(create_documents_df(spark, rows)).drop("text_hash")
    assert bag(runs_df) == Counter([(7, 1, 3), (7, 5, 3), (None, 0, 3)])


def test_deduplicates_long_and_frequent_runs_and_keeps_edge_cases(spark):
    line = "the same line again and again, forty characters or more"
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "\n".join([line] * 30_000)),
        *((1000 + n, f"{line}\nown {n}") for n in range(600)),
    ]
    docs_df = create_documents_df(spark, [*rows, (2, f"{line}\n \n{line}")])
    deduplicated_df = remove_repeated_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        *EDGE_CASE_DOCUMENTS,
        (1, line),
        *((1000 + n, f"own {n}") for n in range(600)),
    ]
    assert bag(deduplicated_df.select("doc_id", "text")) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(create_documents_df(spark, [])).collect() == []
