"""Synthetic text generators and a reference implementation of word splitting."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string"

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi nu pe ra so ti vé zu ber gan hol jüx".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size, 0) + bool(words))
    }


def random_text(seed: int, num_words: int) -> str:
    """Generate random synthetic words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal or output columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def nulls_last(value: object) -> tuple:
    return value is None, value or 0
