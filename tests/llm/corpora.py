"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerspark.llm.corpus import SCHEMAS

# Names the operators use for their output and intermediate columns.
CLASHING_COLUMNS = (
    """score count size key text_key document found identity fingerprint component
    component_id root lot ids start length block word spans shard slot label draw stratum windows
    digest n_tokens item_id trains _salt _slice""".split()
)
_ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def generate_text(
    seed: int, num_words: int, syllables: str = "ta re mi on ul ke so va"
) -> str:
    """Generate deterministic text from random syllables, with skewed word frequencies."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def tokenize_on_whitespace(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def make_edge_case_rows() -> list[tuple]:
    """Build edge cases: nulls in each column, empty and long texts, duplicate texts/rows/IDs."""
    texts = [
        None,
        "",
        " \t\n",
        "?! 12",
        "one",
        "ONE\xa0two\x00 Ünï 中文 😀",
        "x" * 70_000,
    ]
    texts += [
        generate_text(1, 60_000),
        generate_text(2, 80),
        generate_text(2, 80),
        generate_text(2, 80).upper(),
        generate_text(3, 200),
    ]
    rows = [
        (doc_id, text, "aa", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    rows += [(20, generate_text(4, 50), None, None, None)] * 3
    rows += [
        (21, generate_text(5, 50), "aa", "web", 1),
        (21, generate_text(6, 50), "aa", "web", 1),
    ]
    return [
        *rows,
        (None, generate_text(7, 50), "aa", "web", 1),
        (-(2**63), generate_text(8, 50), "aa", "web", 1),
    ]


def with_clashing_columns(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns to expose column name collisions."""
    extra_columns = {name: lit("extra") for name in CLASHING_COLUMNS}
    return (
        spark.createDataFrame(rows, SCHEMAS["documents"])
        .coalesce(3)
        .withColumns(extra_columns)
    )


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)
