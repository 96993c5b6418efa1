"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008).

A signature is a chain of the content words that follow a stop word. Stop words are frequent in
prose and rare in menus and banners, so the signatures favour a page's main content over boilerplate.
"""

import base64
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbook.llm.batches import (
    Hashes,
    tokenize_alphanumeric,
    struct_array,
    make_text_udf,
)
from weekbook.llm.frames import expand_struct
from weekbook.llm.set_blocks import STRETCH, SetBlock, Threshold
from weekbook.llm.similar_sets import SimilarSets

# Articles, forms of "to be" and the most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the a an is are was were be of and to in that "
    "der die das den dem des ein eine ist sind war und von zu mit "
    "le la les un une est sont de du et que en "
    "el los las una es son del y"
)


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Configuration for spot signature extraction.

    Each stop word in ``anchors`` starts a chain of ``chain_length`` content words, ``distance``
    apart. Case and punctuation are ignored. So that lists and unsupported languages also get
    signatures, chains additionally start at the beginning of each text, at every word of a text
    without anchors, and at every word of a run of more than ``max_gap`` words without an anchor.
    """

    anchors: str = STOP_WORDS
    chain_length: int = 3
    distance: int = 1
    max_gap: int = 24

    def signatures(self, texts: pa.Array) -> Hashes:
        """Return the sorted, distinct signatures of each text."""
        anchors = tokenize_alphanumeric(pa.array([self.anchors])).hashes()
        tokens = tokenize_alphanumeric(texts).hashes()
        is_content = ~np.isin(tokens.values, anchors.values)
        # If a text contains only stop words, treat them as content words.
        has_no_content = np.diff(tokens.where(is_content).offsets) == 0
        is_content |= np.repeat(has_no_content, np.diff(tokens.offsets))
        content = tokens.where(is_content)

        is_run_start = np.append(
            np.diff(np.flatnonzero(is_content), prepend=-1) > 1, True
        )
        is_run_start[content.offsets] = True
        run_lengths = np.diff(np.flatnonzero(is_run_start))
        content_counts = np.diff(content.offsets)
        in_long_run = np.repeat(run_lengths > self.max_gap, run_lengths)
        in_anchorless_text = np.repeat(
            content_counts == np.diff(tokens.offsets), content_counts
        )
        starts = np.flatnonzero(is_run_start[:-1] | in_long_run | in_anchorless_text)
        return content.chains(starts, self.chain_length, self.distance).distinct()


def spot_fingerprint(
    text: Column | str, config: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """Return a struct of the text's ``signatures`` and their Base64 encoding, ``fingerprint``.

    The result depends only on the full text, so fingerprints are comparable across runs. A text
    that is null or contains no words has no signatures and an empty fingerprint.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        signatures = config.signatures(texts)
        packed = signatures.values.astype(">u8")
        encoded = [
            base64.b64encode(packed[start:end])
            for start, end in pairwise(signatures.offsets)
        ]
        return struct_array(
            fingerprint=pa.array(encoded, pa.string()), signatures=signatures.to_arrow()
        )

    return make_text_udf(
        compute_fingerprints, "fingerprint string, signatures array<long>"
    )(text)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two :func:`spot_fingerprint` results, or 1 if both are empty."""
    intersection_size = F.size(
        F.array_intersect(left["signatures"], right["signatures"])
    )
    union_size = (
        F.size(left["signatures"]) + F.size(right["signatures"]) - intersection_size
    )
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def fingerprint_documents(
    docs: DataFrame, config: SpotSignatureConfig = SpotSignatureConfig()
) -> DataFrame:
    """Add the ``fingerprint`` and ``signatures`` columns computed by :func:`spot_fingerprint`.

    No shuffle is required. Duplicate rows get identical results, nulls in other columns have no
    effect, and empty input gives empty output. Existing columns with these names are overwritten;
    all others are preserved.
    """
    return expand_struct(docs, spot_fingerprint("text", config))


def match_fingerprints(
    docs: DataFrame,
    similarity: float = 0.8,
    config: SpotSignatureConfig = SpotSignatureConfig(),
    block_sets: int = 512,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_signatures`` and ``group_id`` for each row.

    Two documents are linked if their fingerprint similarity is at least ``similarity``, with no
    false negatives. ``group_id`` is the minimum id in the connected component. Sets are partitioned
    by size so that matching sets fall in the same or adjacent partitions. ``block_sets`` limits the
    number of sets per task and doesn't affect the result.

    A text without signatures matches nothing. A row with a null id matches nothing and has no
    group. Duplicate rows are preserved and get identical results. Empty input gives empty output,
    and other columns are dropped.
    """
    threshold = Threshold.of(similarity)

    def get_length_partitions(size: Column) -> Column:
        # Partitions are slightly wider than required, so rounding can't separate a matching pair.
        partition = F.floor(F.log(size) / (0.001 - math.log(similarity)))
        return F.array(partition, partition + 1)

    similarity_join = SimilarSets(
        docs,
        config.signatures,
        link_by_pruned_jaccard,
        threshold,
        block_sets,
        get_length_partitions,
    )
    return similarity_join.groups().toDF("doc_id", "n_signatures", "group_id")


def link_by_pruned_jaccard(block: SetBlock, threshold: Threshold) -> None:
    """Link all similar sets in ``block``.

    Each set is compared with the larger sets in other groups, rarest signatures first. A candidate
    is pruned as soon as the set sizes and the mismatches so far make the threshold unreachable.
    """
    size_order = np.argsort(block.sizes, kind="stable")
    for rank, set_idx in enumerate(size_order):
        size = block.sizes[set_idx]
        path = block.paths[set_idx]
        candidates = size_order[rank + 1 :]
        candidates = candidates[block.groups[candidates] != block.groups[set_idx]]
        overlaps = np.zeros(len(candidates), np.int64)
        for start in range(0, len(path), STRETCH):
            can_match = threshold.reached(
                overlaps + len(path) - start, size, block.sizes[candidates]
            )
            candidates = candidates[can_match]
            overlaps = overlaps[can_match]
            if not len(candidates):
                break
            overlaps += block.overlaps(path[start : start + STRETCH])[candidates]
        is_match = threshold.reached(overlaps, size, block.sizes[candidates])
        block.link(set_idx, candidates[is_match], overlaps[is_match])
