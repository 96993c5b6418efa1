"""Test boilerplate line detection. The notices and log lines here are synthetic."""

import re
from collections import Counter
from collections.abc import Collection

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_by_id,
    create_corpus,
    generate_text,
)
from weekbook.llm.line_templates import drop_template_lines, find_recurring_templates


def test_drops_only_recurring_template_lines(spark):
    def make_lines(n: int) -> list[tuple[str, bool]]:
        """Return ``(line, is_boilerplate)`` for each line of document ``n``."""
        return [
            ("All rights reserved.", True),
            (f"The same {generate_text(n, 7)}", False),
            (f"Page {n} of {40 + n}\r", True),
            ("", False),
            (f"Posted by {generate_text(('name', n), 1)} in the  general forum", True),
            (f"{n} {n * n} {n + 7}", False),
            (
                f"{generate_text('terms', 150)} {generate_text(('party', n), 1)} {generate_text('more terms', 150)}",
                True,
            ),
            (
                (
                    "Seen in only four documents."
                    if n < 4
                    else generate_text(("own", n), 5)
                ),
                False,
            ),
            (" ", False),
        ]

    docs = create_corpus(
        spark, [(n, "\n".join(line for line, _ in make_lines(n))) for n in range(8)]
    )
    rows_by_id = collect_by_id(drop_template_lines(docs))
    assert rows_by_id[0].text == "\n".join(line for line, _ in make_lines(0))
    for n in range(1, 8):
        assert rows_by_id[n].text == "\n".join(
            line for line, is_boilerplate in make_lines(n) if not is_boilerplate
        )
        assert (rows_by_id[n].n_dropped_lines, rows_by_id[n].dropped_lines) == (
            4,
            [0, 2, 4, 6],
        )
    *short_templates, long_template = sorted(find_recurring_templates(docs).collect())
    assert short_templates == [
        ("All rights reserved.", 8, 0),
        ("Page <*> of <*>", 8, 0),
        ("Posted by <*> in the general forum", 8, 0),
    ]
    assert long_template == (
        f"{generate_text('terms', 150)} <*> {generate_text('more terms', 150)}",
        8,
        0,
    )


def notice(
    n_tokens: int, variable_positions: Collection[int], seed: int | None = None
) -> str:
    """Build a line with seeded words at ``variable_positions``, or wildcards if ``seed`` is None."""
    words = generate_text(("notice", n_tokens), n_tokens).split()
    for position in variable_positions:
        words[position] = "<*>" if seed is None else generate_text((seed, position), 1)
    return " ".join(words)


def test_detects_long_templates_with_scattered_variable_tokens(spark):
    line_specs = [(32, (4, 15, 28)), (60, (5, 30, 55)), (20_000, range(9, 20_000, 50))]
    texts = ["\n".join(notice(*spec, seed) for spec in line_specs) for seed in range(6)]
    docs = create_corpus(spark, enumerate(texts))
    rows_by_id = collect_by_id(drop_template_lines(docs))
    assert [rows_by_id[doc_id].dropped_lines for doc_id in range(6)] == [
        [],
        *[[0, 1, 2]] * 5,
    ]
    assert set(find_recurring_templates(docs).collect()) == {
        (notice(*spec), 6, 0) for spec in line_specs
    }


def test_drops_variants_that_differ_at_different_positions(spark):
    texts = [notice(40, ())] * 5 + [
        notice(40, [position], position) for position in range(2, 40)
    ]
    result = drop_template_lines(create_corpus(spark, enumerate(texts)))
    assert [row.doc_id for row in result.collect() if row.text] == [0]


@pytest.mark.parametrize("percent", [55, 70])
def test_similarity_threshold_is_exact_at_boundary(spark, percent):
    line_specs = [(100, range(percent, 100)), (200, range(2 * percent - 1, 200))]
    texts = ["\n".join(notice(*spec, seed) for spec in line_specs) for seed in range(5)]
    docs = create_corpus(spark, enumerate(texts))
    result = drop_template_lines(docs, similarity=percent / 100, keep_first=False)
    assert [row.dropped_lines for row in result.collect()] == [[0]] * 5


def test_low_cardinality_fields_are_treated_as_variable(spark):
    days = "Mon Tue Wed Thu Fri".split()
    rooms = "red green blue gold grey".split()
    texts = [
        f"We meet on {day} at noon in the {room} room" for day in days for room in rooms
    ]
    result = drop_template_lines(
        create_corpus(spark, enumerate(texts)), keep_first=False
    )
    assert {row.text for row in result.collect()} == {""}


def test_frequency_counts_only_distinct_documents(spark):
    rows = [
        (1, "Once more.\n" * 9),
        *[(2, "Once more.")] * 9,
        *[(None, "Once more.")] * 9,
    ]
    assert (
        drop_template_lines(create_corpus(spark, rows))
        .where("n_dropped_lines > 0")
        .isEmpty()
    )

    rows = [(1, "Menu"), (2, "Menu\nfirst"), (2, "second\nMenu"), (None, "Menu\nthird")]
    result = drop_template_lines(create_corpus(spark, rows), min_documents=2)
    assert sorted(row.text for row in result.collect()) == [
        "Menu",
        "first",
        "second",
        "third",
    ]


def test_handles_edge_case_rows(odd_docs, no_docs, capsys):
    result = drop_template_lines(odd_docs)
    assert Counter(row[:2] for row in result.collect()) == Counter(
        row[:2] for row in EDGE_CASE_ROWS
    )
    assert_columns_preserved(result, "n_dropped_lines")
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert drop_template_lines(no_docs).isEmpty()
