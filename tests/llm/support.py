"""Synthetic corpora and shared helpers for the LLM tests."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th er in an ed ing tion st ly wh ou".split(),
    "fr": "eau ou é è ment que ier ç ai oi eux".split(),
    "el": "κα το με ση πο λη ρι να δε φω".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  two  spaces \t and\r\nlines \n",
    "trailing   ",
    "It's 12,345.6 o'clock -- they'll've gone!!!",
    "naïve café ﬁn İstanbul ΟΔΟΣ e\u0301 \u0301x",
    "日本語のテキスト 📦🧿 \U0010ffff \u0558's",
    "no\u00a0break \u00a0 em\u2003space \u3000 \x1c\x85 nul\x00byte",
    "<|endoftext|> <s> </s> <unk> <0x41> <|startoftext|>x",
    "▁marks ▁▁ in▁text " + " " * 40 + "end",
    "a" * 3000,
    "ab" * 700 + " " + "1234567890" * 50,
]


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents(
    spark: SparkSession, texts: Sequence, ids: Sequence | None = None
) -> DataFrame:
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns(dict.fromkeys(names, lit("mine")))


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
