"""Synthetic texts and shared helpers for the corpus tests."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random alphabetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "w" + str(word_id).translate(str.maketrans("0123456789", "aeioubcdfg"))
        for word_id in word_ids
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two words",
    "same text twice over",
    "same text twice over",
    "  ÉCOLE İstanbul ΟΔΟΣ cafe\u0301 no\u00a0break\u2003wide 日本語 🙂👍🏽 \x00\x1c\x85 it's <|endoftext|>x \n\n",
    "a b c a b c\nline\nline\n\nline\r\n# * $",
    generate_text(1, 40_000),
    "x" * 30_000,
]


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    texts = list(texts)
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_document_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_stored_rows(data_dir, "documents")
    }


def split_words(text: str | None, lower: bool = True) -> list[str]:
    text = (text or "").translate(
        str.maketrans(ascii_uppercase, ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
