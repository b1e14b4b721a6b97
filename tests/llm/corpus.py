"""Builders for small test corpora. All texts are synthetic, and the edge cases are intentional."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.builders import make_df, write_file

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "same row",
    "same row",
    "It's   a TEST,\n\n\nisn't it?  \t\r\n Yes!!! 'tis. ",
    "ΟΔΟΣ İstanbul ǅ ß é J̌ ≮ Å 한국어 日本語 \U0001f600\U0001f469‍\U0001f4bb",
    "no break  wide 　 \u0085next \x1c\x00 ﻿� end ",
    "a  <|endoftext|> b<|startoftext|><|ENDOFTEXT|> \n <|endoftext|>\n\nx</w>",
    "12345 3.14 ½ x²",
    "ab" * 3_000,
]

# Names that the operators use for their output and temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "score",
        "ids",
        "spans",
        "tree",
        "fingerprint",
        "contamination",
        "lang_pred",
        "decoded",
        "label",
        "rank",
    ),
    *(
        "range",
        "row",
        "kept",
        "node",
        "root",
        "digest",
        "part",
        "count",
        "position",
        "_key",
        "_salt",
        "odd.name",
    ),
)


def words(
    count: int, seed: int, syllables: str = "ka lo mi ne ru sa ti vo ze bu"
) -> list[str]:
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(count: int, seed: int) -> str:
    """Generate a text of ``count`` random words."""
    return " ".join(words(count, seed))


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_documents_df_with_ids(spark, enumerate(texts))


def create_documents_df_with_ids(
    spark: SparkSession, rows: Iterable[tuple]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return make_df(spark, list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMN_NAMES})


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables to a data directory. Omitted tables are empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        write_file(
            data_dir / f"{name}.parquet", tables.get(name, []), StructType.fromDDL(ddl)
        )
    return str(data_dir)
