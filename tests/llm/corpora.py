"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.llm.arrays import Ragged
from tripmart.session import create_small_df

EDGE_CASE_TEXTS = [None, "", " \t\n\r\x0b\x0c", "x", "\x00", "12 34 !?"]
EDGE_CASE_TEXTS += ["naïve 東京 😀 \u00a0 ÉCOLE", "a\n\na\n \n \nb"]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row start spans kept score ids label node place count length rest columns language host cell".split()


def create_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Create a DataFrame coalesced to two partitions, with extra columns to expose name collisions."""
    df = create_small_df(spark, rows, StructType.fromDDL(schema)).coalesce(2)
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    return create_df(spark, list(rows), "doc_id long, text string")


def as_ragged(texts: list) -> Ragged:
    return Ragged.from_binary(pa.array([text or "" for text in texts], pa.binary()))


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ren tu sha po vel en dor"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for edit_index in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit_index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
