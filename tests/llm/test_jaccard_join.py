"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_corpus,
    replace_random_words,
    brute_force_components,
    generate_text,
    split_words,
)
from weekbook.llm import definitions, queries
from weekbook.llm.batches import Hashes, counts_to_offsets
from weekbook.llm.components import connected_components
from weekbook.llm.fingerprints import link_by_pruned_jaccard
from weekbook.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    find_jaccard_edges,
    link_by_prefix_tree,
)
from weekbook.llm.set_blocks import SetBlock, Threshold


def shingles(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


@pytest.mark.parametrize("link_block", [link_by_prefix_tree, link_by_pruned_jaccard])
@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=14),
    st.sampled_from([50, 80, 100]),
    st.sampled_from([1, 70]),
)
def test_block_linking_matches_brute_force(link_block, small_sets, percent, scale):
    sets = [
        {value * scale + k for value in values for k in range(scale)}
        for values in small_sets
    ]
    doc_freq = Counter(value for values in sets for value in values)
    sorted_values = [
        value
        for values in sets
        for value in sorted(values, key=lambda v: (doc_freq[v], v))
    ]
    sizes = np.array([len(values) for values in sets])
    block = SetBlock(
        Hashes(np.array(sorted_values), counts_to_offsets(sizes)),
        np.array([doc_freq[value] for value in sorted_values]),
        sizes,
        np.arange(len(sets)),
    )
    link_block(block, Threshold.of(percent / 100))
    assert dict(enumerate(block.groups)) == brute_force_components(
        dict(enumerate(sets)), percent
    )


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Near duplicates, texts sharing a passage, sliding windows, singletons and boundary cases."""
    base = generate_text("base", 150)
    passage = generate_text("passage", 90)
    chain_words = generate_text("drift", 400).split()
    texts = [
        *(replace_random_words(base, seed, seed % 6) for seed in range(120)),
        *(f"{passage} {generate_text(seed, 2 + seed % 20)}" for seed in range(60)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)),
        *(generate_text(("alone", seed), seed) for seed in range(12)),
        *(generate_text("edge", length) for length in (12, 14, 17)),
        *["Few Words", "few\twords\n", "Écrit", "écrit", base.upper()],
    ]
    return random.Random(0).sample(texts, len(texts))


def test_edges_match_brute_force(spark, texts):
    sets = list(map(shingles, texts))
    edges_df, members_df = find_jaccard_edges(
        create_corpus(spark, enumerate(texts)), block_sets=16
    )
    representative_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    assert [
        row.representative_id for row in sorted(members_df.collect())
    ] == representative_ids
    pairs = (
        (a, b, sets[a], sets[b])
        for a, b in combinations(sorted(set(representative_ids)), 2)
    )
    scored_pairs = (
        (a, b, len(left & right) / len(left | right)) for a, b, left, right in pairs
    )
    assert sorted(map(tuple, edges_df.collect())) == [
        pair for pair in scored_pairs if pair[2] >= 0.8
    ]


@pytest.mark.parametrize("block_sets", [512, 4])
def test_components_match_brute_force(spark, texts, block_sets):
    sets = {doc_id: shingles(text) for doc_id, text in enumerate(texts)}
    expected = [
        (doc_id, len(sets[doc_id]), root)
        for doc_id, root in brute_force_components(sets).items()
    ]
    result = jaccard_components(
        create_corpus(spark, enumerate(texts)), block_sets=block_sets
    )
    assert sorted(map(tuple, result.collect())) == expected


def test_long_shuffled_path_is_one_component(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(1001, 1000)]
    parents_df = connected_components(
        spark.createDataFrame(edges, "node long, parent long")
    )
    assert dict(parents_df.collect()) == dict.fromkeys(range(1, 300), 0) | {1001: 1000}


def test_job_matches_reference_sql(spark, medium_dir, run_sql):
    rows = queries.near_duplicate_components(spark, medium_dir).collect()
    assert sorted(map(tuple, rows)) == run_sql(
        definitions.NEAR_DUPLICATE_COMPONENTS_SQL
    )


def test_handles_edge_case_rows(spark, no_docs):
    base = generate_text("base", 200)
    extra_rows = [
        (10, None),
        (11, generate_text("no id", 80, "bb")),
        (12, generate_text("twice", 80)),
    ]
    extra_rows += [
        (13, base),
        (14, replace_random_words(base, 1, 1)),
        (14, replace_random_words(base, 2, 1)),
    ]
    actual = Counter(
        map(
            tuple,
            jaccard_components(
                create_corpus(spark, EDGE_CASE_ROWS + extra_rows)
            ).collect(),
        )
    )
    expected_roots = {12: 9, 14: 13}
    assert actual == Counter(
        (doc_id, len(shingles(text)), expected_roots.get(doc_id, doc_id))
        for doc_id, text, *_ in EDGE_CASE_ROWS + extra_rows
    )
    assert jaccard_components(no_docs).isEmpty()


def test_keeps_one_row_per_duplicate_group(odd_docs):
    duplicate_df = odd_docs.where("doc_id = 9").withColumn("doc_id", F.lit(90))
    deduplicated_df = drop_near_duplicates(odd_docs.union(duplicate_df))
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        {row[0] for row in EDGE_CASE_ROWS}
    )
    assert_columns_preserved(deduplicated_df)
