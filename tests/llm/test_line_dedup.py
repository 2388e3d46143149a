"""Test the distributed suffix array against an in-memory sort, and line deduplication against brute force."""

import os
import random
from collections import Counter

import pytest

from tallyshelf.llm.line_dedup import OUTPUT_COLUMNS, dedup_lines
from tallyshelf.llm.suffix_array import build_suffix_array
from tests.llm.corpora import (
    make_corpus,
    count_result_rows,
    to_ranges,
    table,
    with_colliding_columns,
)

FOOTER = "All of these pages end in this one made-up line."


def brute_force_line_dedup(
    rows: list[tuple], min_chars: int, min_lines: int
) -> Counter:
    first_occurrences, results = {}, {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed_positions = [] if text is None else text.split("\n"), set()
        for start in range(len(lines)):
            ends = range(start + min_lines, len(lines) + 1)
            ends = (
                end for end in ends if len("\n".join(lines[start:end])) + 1 >= min_chars
            )
            if end := next(ends, None):
                source_lines, source_start = first_occurrences.setdefault(
                    tuple(lines[start:end]), (lines, start)
                )
                if source_lines is not lines or source_start != start:
                    removed_positions.update(
                        range(
                            start,
                            start
                            + len(
                                os.path.commonprefix(
                                    [source_lines[source_start:], lines[start:]]
                                )
                            ),
                        )
                    )
        kept_text = (
            None
            if text is None
            else "\n".join(
                line for pos, line in enumerate(lines) if pos not in removed_positions
            )
        )
        results[doc_id, text] = (
            doc_id,
            len(lines),
            len(removed_positions),
            to_ranges(removed_positions),
            kept_text,
        )
    return Counter(results[row] for row in rows)


def test_suffix_array_and_lcp_match_in_memory_sort(spark_at_scale):
    rng = random.Random(8)
    sequences = [rng.choices(range(3), k=rng.randint(1, 12)) for _ in range(30)] + [
        [1] * 15,
        [1] * 13 + [0],
    ] * 2
    rows, suffixes = [], {}
    for index, sequence in enumerate(sequences):
        start = 100 * index
        rows += [
            (symbol, start + offset, start, start + len(sequence))
            for offset, symbol in enumerate(sequence)
        ]
        suffixes |= {
            start + offset: sequence[offset:] for offset in range(len(sequence))
        }
    suffix_array_df = build_suffix_array(
        table(
            spark_at_scale,
            "symbol bigint, position bigint, start bigint, end bigint",
            rows,
        )
    )
    actual = sorted(suffix_array_df.collect(), key=lambda row: row.slot)
    sorted_suffixes = sorted(suffixes.values())
    assert [suffixes[row.position] for row in actual] == sorted_suffixes
    assert [row.lcp for row in actual] == [
        len(os.path.commonprefix(pair))
        for pair in zip([[], *sorted_suffixes], sorted_suffixes)
    ]


def test_removes_boilerplate_and_duplicates_but_keeps_isolated_short_lines(spark):
    article = "A first line that is long enough to count alone.\n}\nYes."
    rows = [
        (1, f"{article}\n{FOOTER}"),
        (2, f"Yes.\nSomething else\n}}\nand more\n{FOOTER}"),
        (3, article),
    ]
    deduped_df = dedup_lines(make_corpus(spark, rows)).select("doc_id", "kept_text")
    assert dict(deduped_df.collect()) == {
        1: rows[0][1],
        2: "Yes.\nSomething else\n}\nand more",
        3: "",
    }


@pytest.mark.parametrize(("min_chars", "min_lines"), [(12, 1), (1, 3)])
def test_removed_runs_match_brute_force(spark_at_scale, min_chars, min_lines):
    rng = random.Random(min_chars)
    shared_lines = ["", "a", "bé", "b\r", FOOTER]
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choices([*shared_lines, f"own {doc_id}"], k=rng.randint(1, 14))
            ),
        )
        for doc_id in range(60)
    ]
    long_text = "\n".join([*map(str, range(30_000)), FOOTER, "z" * 300_000])
    rows += [
        (70, None),
        (71, ""),
        (72, "c\n" * 15),
        (-5, "a\na\nbé\na"),
        (73, long_text),
        (None, FOOTER),
        (None, None),
    ]
    rows += [(74, "an id with"), (74, "two texts"), *rows[:3]]
    rng.shuffle(rows)
    result_df = dedup_lines(
        with_colliding_columns(
            make_corpus(spark_at_scale, rows), *OUTPUT_COLUMNS, "line"
        ),
        min_chars,
        min_lines,
    )
    assert count_result_rows(
        result_df, "doc_id", *OUTPUT_COLUMNS
    ) == brute_force_line_dedup(rows, min_chars, min_lines)


def test_handles_empty_corpus(spark):
    assert dedup_lines(make_corpus(spark, [])).collect() == []
