"""Test line deduplication against a brute-force edit distance comparison with all earlier lines."""

import random
from functools import cache

import pytest

from dockpulse.llm.line_dedup import drop_duplicate_lines, remove_duplicate_lines
from tests.llm.texts import EDGE_CASE_TEXTS, documents, sort_records, generate_text
from tests.rows import collect_records


@cache
def within(one, other, edits):
    """Check that the edit distance is at most ``edits`` by trying each edit at the first mismatch."""
    if one == other or not edits:
        return one == other
    prefix_len = [*(a == b for a, b in zip(one, other)), False].index(False)
    offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        within(one[prefix_len + a :], other[prefix_len + b :], edits - 1)
        for a, b in offsets
    )


def brute_force_line_dedup(rows, max_edits, min_chars):
    def is_duplicate(line, earlier):
        return within(
            line, earlier, max_edits * (min(len(line), len(earlier)) >= min_chars)
        )

    seen, result = [], []
    for doc_id, text in sorted(rows):
        kept_lines, removed_line_nos = [], []
        for line_no, line in enumerate((text or "").split("\n")):
            if line.strip() and any(is_duplicate(line, earlier) for earlier in seen):
                removed_line_nos.append(line_no)
            else:
                kept_lines.append(line)
            seen += [line] * bool(line.strip())
        result.append((doc_id, text and "\n".join(kept_lines), removed_line_nos))
    return result


def mutate_line(line, edits, rng):
    """Apply ``edits`` random insertions, substitutions, deletions or transpositions to a line."""
    for _ in range(edits):
        pos = rng.choice([0, len(line) // 2, len(line) - 1, rng.randrange(len(line))])
        replacement, replaced_len = rng.choice(
            [("é", 0), ("😀", 1), ("", 1), (line[pos : pos + 2][::-1], 2)]
        )
        line = line[:pos] + replacement + line[pos + replaced_len :]
    return line


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_removed_lines_match_brute_force(spark, as_if_large, max_edits):
    rng = random.Random(max_edits)
    base_lines = [generate_text(count, count) for count in (2, 3, 4, 5, 8)] + [
        "a" * 14,
        "abababababababab",
    ]
    texts = [
        "\n".join(
            mutate_line(rng.choice(base_lines), rng.randint(0, 3), rng)
            for _ in range(4)
        )
        for _ in range(60)
    ]
    texts += EDGE_CASE_TEXTS[:-1] * 2
    rows = list(zip(rng.sample(range(-99, 999), len(texts)), texts))
    result_df = remove_duplicate_lines(
        documents(spark, rows, line=1, line_no=2), max_edits, 10
    )
    assert collect_records(result_df, *result_df.columns) == brute_force_line_dedup(
        rows, max_edits, 10
    )


def test_keeps_first_occurrence_for_large_clusters_and_long_lines(spark):
    long_line = generate_text(20_000, 1)
    rows = [
        (doc_id, f"You are visitor number {chr(0x4E00 + doc_id)}")
        for doc_id in range(300)
    ]
    rows += [(300, long_line), (301, long_line[:70_000] + long_line[70_001:])]
    assert collect_records(drop_duplicate_lines(documents(spark, rows)), "doc_id") == [
        (0,),
        (300,),
    ]


def test_preserves_columns_and_drops_documents_emptied_by_dedup(spark):
    rows = [
        (1, "a\n\nb"),
        (1, "a\n\nb"),
        (2, "b\n\nc\nc"),
        (3, "a\n \nb"),
        (4, None),
        (5, ""),
    ]
    deduped_df = drop_duplicate_lines(
        documents(spark, [*rows, (None, "c\nd")], row=7, removed_lines=8)
    )
    expected = [
        (1, "a\n\nb"),
        (1, "a\n\nb"),
        (2, "\nc"),
        (4, None),
        (5, ""),
        (None, "d"),
    ]
    assert collect_records(deduped_df, *deduped_df.columns) == sort_records(
        (*row, 7, 8) for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(documents(spark, [])).isEmpty()
