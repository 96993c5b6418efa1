"""Small test corpora and related helpers. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu ma mi mu ra ri ru".split(),
    "bb": "sch berg ein ung keit zw pf ö ü ss tz ach or el".split(),
    "cc": "до бре за ми ло ст ра не го ви че ку".split(),
}

# Names that operators use for output or intermediate columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key size count rank part block origin label node digest lines dropped document turn "
    "text_key rewritten borrowed score kept epoch n_tokens Shard signatures n_dropped_lines"
).split() + ["a.b", "two words"]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int, lang: str = "aa") -> str:
    """Generate random words that rarely repeat. The output is deterministic for a given seed."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = generate_text((seed, position), 1) + "x"
    return " ".join(words)


def create_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)``."""
    records = [(*row, "aa", "web")[:4] + (row[1] and len(row[1]) or 0,) for row in rows]
    return spark.createDataFrame(records, SCHEMA).coalesce(3)


EDGE_CASE_ROWS = [
    (1, None, "aa", "web"),
    (2, "", None, None),
    (3, " \t\r\n\x0b\x0c\n", "aa", "web"),
    (4, "one", None, "web"),
    (5, "12 345 #$% \x00", "aa", None),
    (6, "İẞK naïve words — “quoted” 😀 汉字没有空格" * 3, "bb", "news"),
    (7, "x" * 700_000, "aa", "web"),
    (8, generate_text("long", 120_000), "aa", "books"),
    (9, generate_text("twice", 80), "aa", "web"),
    (9, generate_text("twice", 80), "aa", "web"),
    (None, generate_text("no id", 80, "bb"), "bb", "news"),
    (-(2**62), generate_text("low", 80, "bb"), "bb", "news"),
    (2**62 + 1, generate_text("high", 80), "aa", "web"),
]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_columns_preserved(result: DataFrame, *overwritten: str) -> None:
    """Assert that the :func:`with_conflicting_columns` columns are intact, except ``overwritten``."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    row = result.first()
    for name in CONFLICTING_COLUMN_NAMES:
        if name.lower() in overwritten:
            assert row[name.lower()] != "mine"
        else:
            assert row[name] == "mine"


def collect_by_id(result: DataFrame) -> dict:
    return {row.doc_id: row for row in result.collect()}


def brute_force_components(
    sets: dict[int, set], threshold_pct: int = 80
) -> dict[int, int]:
    """Map each key to the lowest key in its connected component, using all-pairs Jaccard similarity."""
    roots = {key: key for key in sets}
    for left_key, left in sets.items():
        for right_key, right in sets.items():
            if (
                left_key < right_key
                and left
                and 100 * len(left & right) >= threshold_pct * len(left | right)
            ):
                low, high = sorted((roots[left_key], roots[right_key]))
                roots = {
                    node: low if root == high else root for node, root in roots.items()
                }
    return roots
