"""Exact Jaccard similarity self-join on word n-grams, using a prefix tree of the ordered sets."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekbook.llm.batches import Hashes, Texts, find_masked_spans
from weekbook.llm.frames import shuffle_hash_join, columns_by_name, unwrap_row, wrap_row
from weekbook.llm.set_blocks import STRETCH, SetBlock, Threshold
from weekbook.llm.similar_sets import SimilarSets


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_sets: int = 512,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    Each document is represented by its distinct shingles of ``shingle_words`` words, with ASCII
    letters lowercased; a shorter text forms a single shingle. Two documents are linked if their
    Jaccard similarity is at least ``similarity``. ``component_id`` is the minimum id in the connected
    component. ``block_sets`` limits the number of sets per task and doesn't affect the result.

    Texts are never truncated. A text that is null or contains no words has an empty set and matches
    nothing. A row with a null id matches nothing and has no component. Duplicate rows are preserved
    and get identical results. Empty input gives empty output, and other columns are dropped.
    """
    groups = _build_similarity_join(
        docs, shingle_words, similarity, block_sets
    ).groups()
    return groups.toDF("doc_id", "n_shingles", "component_id")


def find_jaccard_edges(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_sets: int = 512,
) -> tuple[DataFrame, DataFrame]:
    """Return the edges behind :func:`jaccard_components` and each document's representative.

    Documents with identical sets are represented by their minimum id. The first DataFrame has one
    row per linked pair of representatives: ``doc_id``, the higher ``other_id`` and their
    ``similarity``. The second gives every row's ``representative_id``. The edge count is quadratic
    in the size of a near-duplicate cluster, so prefer :func:`jaccard_components` where it suffices.
    """
    similarity_join = _build_similarity_join(
        docs, shingle_words, similarity, block_sets
    )
    return similarity_join.links(), similarity_join.representatives().toDF(
        "doc_id", "n_shingles", "representative_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum id in each connected component.

    Among rows that share an id, the one whose text sorts first is kept. All rows with a null id
    are kept, and all columns are preserved.
    """
    components = jaccard_components(docs, shingle_words, similarity)
    duplicate_ids = components.where(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    id_window = Window.partitionBy("doc_id").orderBy(F.col("row.text").asc_nulls_last())
    first_per_id = (
        wrap_row(docs.where(F.col("doc_id").isNotNull()), **columns_by_name("doc_id"))
        .withColumn("turn", F.row_number().over(id_window))
        .where(F.col("turn") == 1)
    )
    deduplicated = unwrap_row(
        shuffle_hash_join(first_per_id, duplicate_ids.distinct(), "doc_id", "left_anti")
    )
    return deduplicated.union(docs.where(F.col("doc_id").isNull()))


def _build_similarity_join(
    docs: DataFrame, shingle_words: int, similarity: float, block_sets: int
) -> SimilarSets:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    shingle_fn = partial(shingle_sets, shingle_words=shingle_words)
    return SimilarSets(
        docs, shingle_fn, link_by_prefix_tree, Threshold.of(similarity), block_sets
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Hashes:
    """Return the sorted, distinct shingle hashes of each text."""
    raw = Texts.of(texts)
    lowercased = Texts(raw.data | raw.between("A", "Z") * np.uint8(32), raw.offsets)
    word_hashes = lowercased.hashes(find_masked_spans(raw.in_words(), raw.offsets))
    return word_hashes.shingles(shingle_words).distinct()


class PrefixTreeNode:
    """A prefix tree node, holding its incoming edge's elements and the sets at and below it."""

    def __init__(self, edge: np.ndarray, below: list[int]):
        self.edge = edge
        self.below = below
        self.ending: list[int] = []
        self.children: dict[int, PrefixTreeNode] = {}

    def insert(self, set_idx: int, path: np.ndarray) -> None:
        """Insert a set under this node, splitting an existing edge where the path diverges."""
        node = self
        node.below.append(set_idx)
        while len(path):
            child = node.children.setdefault(path[0], PrefixTreeNode(path, []))
            prefix_len = min(len(path), len(child.edge))
            mismatches = np.flatnonzero(path[:prefix_len] != child.edge[:prefix_len])
            prefix_len = mismatches[0] if len(mismatches) else prefix_len
            if prefix_len < len(child.edge):
                split_node = node.children[path[0]] = PrefixTreeNode(
                    path[:prefix_len], child.below.copy()
                )
                child.edge = child.edge[prefix_len:]
                split_node.children[child.edge[0]] = child
                child = split_node
            node, path = child, path[prefix_len:]
            node.below.append(set_idx)
        node.ending.append(set_idx)


def link_by_prefix_tree(block: SetBlock, threshold: Threshold) -> None:
    """Link all similar sets in ``block``.

    All sets traverse the tree together as probes, each with a running overlap count, so an edge is
    processed once for all sets below it. A probe is pruned from a subtree when the remainder of its
    own path, or of the subtree's longest path, is too short to reach the threshold, or when it is
    already in the same group as every set in the subtree.
    """
    root = PrefixTreeNode(np.empty(0, np.int64), [])
    for set_idx, path in enumerate(block.paths):
        root.insert(set_idx, path)
    sizes = block.sizes
    path_lengths = np.array([len(path) for path in block.paths])

    stack = [(root, 0, np.arange(len(sizes)), np.zeros(len(sizes), np.int64))]
    while stack:
        node, depth, probes, overlaps = stack.pop()
        subtree_sets = np.array(node.below)
        groups = block.groups[subtree_sets]
        max_length = path_lengths[subtree_sets].max()
        min_size = sizes[subtree_sets].min()
        if (groups == groups[0]).all():
            in_other_group = block.groups[probes] != groups[0]
            probes, overlaps = probes[in_other_group], overlaps[in_other_group]
        for start in range(0, len(node.edge), STRETCH):
            chunk = node.edge[start : start + STRETCH]
            max_remaining = np.minimum(
                block.remaining(probes, chunk[0]), max_length - depth - start
            )
            can_match = threshold.reached(
                overlaps + max_remaining, sizes[probes], min_size
            )
            probes, overlaps = probes[can_match], overlaps[can_match]
            if not len(probes):
                break
            overlaps = overlaps + block.overlaps(chunk)[probes]
        if len(probes):
            for set_idx in node.ending:
                is_match = threshold.reached(overlaps, sizes[probes], sizes[set_idx])
                block.link(set_idx, probes[is_match], overlaps[is_match])
            depth += len(node.edge)
            stack += [
                (child, depth, probes, overlaps) for child in node.children.values()
            ]
