"""Test spot signatures against a reference implementation, and matching against brute force."""

import base64
import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_corpus,
    replace_random_words,
    brute_force_components,
    generate_text,
)
from weekbook.llm.fingerprints import (
    SpotSignatureConfig,
    fingerprint_documents,
    fingerprint_similarity,
    match_fingerprints,
    spot_fingerprint,
)


def generate_article(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        rng.choice(["The", "of", "is,"]) if rng.random() < 0.3 else word
        for word in generate_text(seed, n_words).split()
    )


def reference_spot_signatures(
    text: str, config: SpotSignatureConfig = SpotSignatureConfig()
) -> set[tuple]:
    words = re.findall(r"\w+", text.lower())
    anchors = set(config.anchors.split())
    anchors = set() if anchors.issuperset(words) else anchors
    content_words, chain_starts = [], []
    for is_anchor, group in groupby(words, anchors.__contains__):
        if not is_anchor:
            span = list(group)
            use_every_word = len(span) == len(words) or len(span) > config.max_gap
            chain_starts += range(
                len(content_words),
                len(content_words) + (len(span) if use_every_word else 1),
            )
            content_words += span
    return {
        tuple(content_words[start :: config.distance][: config.chain_length])
        for start in chain_starts
    }


@pytest.mark.parametrize(
    "rule",
    [SpotSignatureConfig(), SpotSignatureConfig("the", chain_length=2, distance=2)],
)
def test_similarity_equals_jaccard_of_signatures(spark, rule):
    base = generate_article("base", 300)
    unanchored = generate_text("bare", 90, "cc")
    pairs = [
        (base, replace_random_words(base, n_edits, n_edits))
        for n_edits in (0, 3, 30, 300)
    ]
    pairs += [
        (unanchored, replace_random_words(unanchored, 0, 2)),
        (base, base.upper()),
        ("of the", "the of"),
        ("a b", ""),
    ]
    similarity_df = spark.createDataFrame(pairs, "a string, b string").select(
        fingerprint_similarity(
            spot_fingerprint("a", rule), spot_fingerprint(F.col("b"), rule)
        )
    )
    sets = [
        (reference_spot_signatures(a, rule), reference_spot_signatures(b, rule))
        for a, b in pairs
    ]
    assert [value for (value,) in similarity_df.collect()] == [
        len(a & b) / len(a | b) for a, b in sets
    ]


@pytest.mark.parametrize("percent, block_sets", [(80, 512), (50, 4)])
def test_groups_match_brute_force(spark, percent, block_sets):
    texts = [
        replace_random_words(generate_article(n % 5, 60 + 25 * (n % 7)), n, n % 9)
        for n in range(150)
    ]
    sets = {
        doc_id: reference_spot_signatures(text) for doc_id, text in enumerate(texts)
    }
    expected = [
        (doc_id, len(sets[doc_id]), root)
        for doc_id, root in brute_force_components(sets, percent).items()
    ]
    docs = create_corpus(spark, enumerate(texts))
    result = match_fingerprints(docs, percent / 100, block_sets=block_sets)
    assert sorted(map(tuple, result.collect())) == expected


@pytest.mark.parametrize(
    "frame, n_words", [("{}", 4), ("{}", 24), ("List of {} and more", 25)]
)
def test_every_word_affects_fingerprint_in_spans_without_anchors(spark, frame, n_words):
    words = generate_text("list", n_words).split()
    variants = [
        words,
        *([*words[:i], "other", *words[i + 1 :]] for i in range(n_words)),
    ]
    docs = create_corpus(
        spark, enumerate(frame.format(" ".join(variant)) for variant in variants)
    )
    assert len(
        {row.fingerprint for row in fingerprint_documents(docs).collect()}
    ) == len(variants)


def test_texts_sharing_only_a_prefix_are_not_grouped(spark):
    docs = create_corpus(
        spark,
        [(n, f"{generate_text('start', 3)} {generate_text(n, 15)}") for n in range(2)],
    )
    assert all(row.group_id == row.doc_id for row in match_fingerprints(docs).collect())


def test_handles_edge_case_rows(odd_docs, no_docs):
    result = fingerprint_documents(odd_docs)
    rows = result.collect()
    assert {row.doc_id for row in rows if not row.fingerprint} == {1, 2, 3}
    assert len({row.fingerprint for row in rows}) == len(EDGE_CASE_ROWS) - 3
    assert all(
        len(base64.b64decode(row.fingerprint)) == 8 * len(row.signatures)
        for row in rows
    )
    assert_columns_preserved(result, "signatures")
    assert all(
        row.group_id == row.doc_id for row in match_fingerprints(odd_docs).collect()
    )
    assert (
        fingerprint_documents(no_docs).isEmpty()
        and match_fingerprints(no_docs).isEmpty()
    )
