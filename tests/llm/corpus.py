"""Small test corpora. All texts are synthetic."""

import os
import random
import re
import string
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "One  TWO",
    "one two\n",
    "ÉTÉ été no　gap\x85here\x1f 日本語 🙂🙂 é \x00nul",
    "it's <|endoftext|> 12,345.67 ... done ,  \n  #*$%&|<>",
    "x" * 3000 + " " + "x" * 2999 + "y",
]


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with skewed word frequencies, as in natural language."""
    return " ".join(
        _generate_word(int(vocab_size ** rng.random())) for _ in range(n_words)
    )


@cache
def _generate_word(rank: int) -> str:
    return "".join(
        random.Random(rank).choices(string.ascii_lowercase, k=2 + rank.bit_length())
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(
    spark: SparkSession, rows: list, conflicting_columns: str = ""
) -> DataFrame:
    """Build a three-partition DataFrame of texts (ids from 0) or ``(doc_id, text)`` rows, plus conflicting columns."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows_with_ids).repartition(3),
        conflicting_columns,
    )


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    return df.select("*", *[F.lit("mine").alias(name) for name in names.split()])


@cache
def _tokenizer(file_name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )


def token_ids(text: str | None, file_name: str, eos_id: int) -> list[int]:
    return [
        *_tokenizer(file_name).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "labels", "pages", "embeddings"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(sql))
