"""Tests for the repetition rules, compared with brute-force sliding-window counts."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_by_id,
    create_corpus,
    generate_text,
    split_words,
)
from weekbook.llm import definitions, queries
from weekbook.llm.repetition import (
    build_lcp_array,
    find_maximal_repeats,
    apply_repetition_rules,
    build_suffix_array,
)

SYMBOL_LISTS = st.lists(st.integers(0, 2), max_size=60)


@settings(deadline=None)
@given(SYMBOL_LISTS)
def test_suffix_and_lcp_arrays_match_naive_sort(values):
    values = [*values, -1]
    suffix_array = sorted(range(len(values)), key=lambda start: values[start:])
    assert build_suffix_array(np.array(values)).tolist() == suffix_array
    lcp_lengths = [
        next(k for k, (x, y) in enumerate(zip(values[a:], values[b:])) if x != y)
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(np.array(values), np.array(suffix_array)).tolist() == [
        0,
        *lcp_lengths,
    ]


@settings(deadline=None)
@given(SYMBOL_LISTS, st.integers(1, 6))
def test_maximal_repeats_cover_exactly_the_repeated_windows(values, length):
    windows = [
        values[start : start + length] for start in range(len(values) - length + 1)
    ]
    repeated_starts = [
        start for start, window in enumerate(windows) if windows.count(window) > 1
    ]
    starts, lengths = find_maximal_repeats(np.array(values, np.int64), length)
    covered = {start + k for start, size in zip(starts, lengths) for k in range(size)}
    assert covered == {start + k for start in repeated_starts for k in range(length)}


def test_enforces_both_thresholds_and_reports_repeat_spans(spark):
    short_repeat = generate_text("refrain", 10, "cc")
    long_repeat = generate_text("chapter", 101)
    texts = {
        1: f"{short_repeat} {generate_text(1, 200)}\n{short_repeat}",
        2: f"{short_repeat} {generate_text(2, 20)} {short_repeat}",
        3: f"{long_repeat} {generate_text(3, 2000)} {long_repeat}",
        4: "a # b\n\n \na # b\n \nA # b\na # b",
    }
    rows_by_id = collect_by_id(
        apply_repetition_rules(create_corpus(spark, texts.items()))
    )
    assert [rows_by_id[doc_id].kept for doc_id in texts] == [True, False, False, True]
    assert [texts[1][start:end] for start, end in rows_by_id[1].repeat_spans] == [
        short_repeat,
        short_repeat,
    ]
    assert (rows_by_id[1].n_repeat_words, rows_by_id[3].longest_repeat) == (20, 101)
    assert (
        rows_by_id[4].n_words,
        rows_by_id[4].n_symbols,
        rows_by_id[4].n_dup_lines,
    ) == (12, 4, 2)


def test_job_matches_reference_sql(spark, medium_dir, run_sql):
    result = queries.repetition_quality(spark, medium_dir)
    assert sorted(map(tuple, result.collect())) == run_sql(
        definitions.REPETITION_QUALITY_SQL
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    result = apply_repetition_rules(odd_docs)
    rows = result.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        words = split_words(row.text)
        assert (row.n_words, row.word_chars) == (len(words), len("".join(words)))
        assert row.kept == (row.doc_id != 6)
    assert_columns_preserved(result, "kept")
    assert apply_repetition_rules(no_docs).isEmpty()
