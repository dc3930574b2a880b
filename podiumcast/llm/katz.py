"""Fit a Katz back-off language model (Katz, 1987) as distributed tables that no single task loads in full.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended to each text.
A token w observed after context h has P(w | h) = c*(h w) / total(h), where c* is the
Good-Turing discounted count. Otherwise, P(w | h) = backoff(h) P(w | h without its first word).
The back-off weight normalizes each context's probabilities to sum to one. The probability mass
discounted from unigrams is assigned to the unknown word.

Model directory layout:

``grams/order=K``
    ``w1`` to ``wK`` and their ``count``, for K from 1 to the model's order.
``contexts/order=K``
    ``w1`` to ``wK``, ``total`` and ``log_backoff``, for K from 0 to order - 1.
``frequent``
    Hashes of the most frequent words. These words use their position in the table as their id, which
    compresses far better than the 63-bit hash ids of all other words. Table size does not affect results.
``discounts``
    c* for the lowest counts of each order. This table is written last.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast.execution import new_output_path, releasing_shuffles, stage_as_parquet
from podiumcast.llm.gram_blocks import (
    group_by_shard,
    deduplicate_ngrams,
    compress_block,
    decompress_blocks,
)
from podiumcast.llm.text import (
    MEGABYTE,
    Words,
    select_id_and_text,
    map_chunks,
    split_words,
)
from podiumcast.operators.relational import skew_aware_join

ORDER = 2
# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
MAX_FREQUENT_WORDS = 500_000

START, END = 0, 1
CHUNK_BYTES = 12 * MEGABYTE
_NGRAMS_PER_SHARD = 1_500_000


class Tokens(NamedTuple):
    """Concatenated token ids for a batch of texts, with each text terminated by ``END``."""

    ids: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.StringArray, frequent_hashes: np.ndarray) -> "Tokens":
        words, hashes = _hash_words(texts)
        ranks = pd.Index(frequent_hashes).get_indexer(hashes)
        ids = np.where(ranks < 0, hashes, END + 1 + ranks)
        return cls(np.insert(ids[words.codes], words.bounds[1:], END))

    def text_starts(self) -> np.ndarray:
        return np.flatnonzero(np.roll(self.ids, 1) == END)

    def grams(self, order: int) -> np.ndarray:
        """Return the n-gram ending at each token, left-padded with ``START`` at the beginning of a text."""
        ngrams = np.empty((order, len(self.ids)), np.int64)
        starts = self.text_starts()
        ngrams[-1] = self.ids
        for column in reversed(range(order - 1)):
            ngrams[column, 1:] = ngrams[column + 1, :-1]
            ngrams[column, starts] = START
        return ngrams


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz model. ``discounts[k - 1][r]`` is c* for an n-gram of order k with count r."""

    spark: SparkSession
    folder: str
    discounts: list[list[float]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        rows = sorted(spark.read.parquet(f"{folder}/discounts").collect())
        return cls(spark, folder, [row["discounted"] for row in rows])

    @property
    def order(self) -> int:
        return len(self.discounts)

    def grams(self, order: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/grams/order={order}")

    def contexts(self, order: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/contexts/order={order}")

    def frequent(self) -> Broadcast:
        return _broadcast_frequent_words(
            self.spark.read.parquet(f"{self.folder}/frequent")
        )


def fit_katz(
    docs: DataFrame,
    folder: str | None = None,
    order: int = ORDER,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> KatzModel:
    """Fit a model on all n-grams up to ``order`` and save it to a new ``folder``.

    N-grams are not pruned. A null or empty text counts as one end token, and rows are not deduplicated.
    Empty input produces a model with an empty vocabulary that assigns probability 1 to the unknown word.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    spark = docs.sparkSession
    texts = select_id_and_text(docs).select("text")
    folder = folder or new_output_path(spark, "katz")

    discounts, lower_tables = [], None
    with releasing_shuffles(spark):
        word_counts = stage_as_parquet(_count_words(texts))
        frequent_words = stage_as_parquet(
            _select_top_words(word_counts, max_frequent_words), f"{folder}/frequent"
        )
        n_shards = shard_count(
            spark, word_counts.select(F.sum("count")).first()[0] or 0
        )
        frequent_bc = _broadcast_frequent_words(frequent_words)
        for n in range(1, order + 1):
            counts = (
                _build_unigrams(word_counts, frequent_words)
                if n == 1
                else _count_ngrams(texts, n, frequent_bc, n_shards)
            )
            ngrams = stage_as_parquet(counts, f"{folder}/grams/order={n}")
            count_of_counts = (
                ngrams.where(F.col("count") <= MAX_DISCOUNTED_COUNT + 1)
                .groupBy("count")
                .agg(F.count("*"))
            )
            discounts.append(
                compute_good_turing_counts(dict(count_of_counts.collect()))
            )
            discounted = ngrams.withColumn("kept", _discounted_count(discounts[-1]))
            lower_tables = discounted, stage_as_parquet(
                _compute_backoff_weights(discounted, n, lower_tables),
                f"{folder}/contexts/order={n - 1}",
            )

    discount_table = pa.table({"order": range(1, order + 1), "discounted": discounts})
    spark.createDataFrame(discount_table).coalesce(1).write.parquet(
        f"{folder}/discounts"
    )
    return KatzModel(spark, folder, discounts)


def compute_good_turing_counts(
    count_of_counts: Mapping[int, int], max_count: int = MAX_DISCOUNTED_COUNT
) -> list[float]:
    """Return c* for counts 0 to ``max_count``, given the number of n-grams observed with each count.

    The total discounted mass equals the mass of the singleton n-grams. A count is left undiscounted
    if the data is too sparse to give a discount ratio strictly between 0 and 1.
    """
    discounted = [float(count) for count in range(max_count + 1)]
    cutoff_correction = (
        (max_count + 1) * count_of_counts.get(max_count + 1, 0) / count_of_counts[1]
        if count_of_counts.get(1)
        else 1
    )
    for count in range(1, max_count + 1):
        if cutoff_correction < 1 and count_of_counts.get(count):
            turing_ratio = (
                (count + 1)
                * count_of_counts.get(count + 1, 0)
                / (count * count_of_counts[count])
            )
            discount_ratio = (turing_ratio - cutoff_correction) / (
                1 - cutoff_correction
            )
            if 0 < discount_ratio < 1:
                discounted[count] *= discount_ratio
    return discounted


def shard_count(spark: SparkSession, n_ngrams: int) -> int:
    return max(
        4 * spark.sparkContext.defaultParallelism,
        math.ceil(n_ngrams / _NGRAMS_PER_SHARD),
    )


def word_columns(first: int, last: int) -> list[str]:
    return [f"w{position}" for position in range(first, last + 1)]


def _hash_words(texts: pa.StringArray) -> tuple[Words, np.ndarray]:
    """Return the tokenized words and a negative hash for each distinct word."""
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return words, (
        np.fromiter(map(xxhash.xxh64_intdigest, word_bytes), np.uint64) | 2**63
    ).view(np.int64)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_chunk(chunk: pa.RecordBatch) -> dict:
        words, hashes = _hash_words(chunk["text"])
        counts = np.append(np.bincount(words.codes, minlength=len(hashes)), len(chunk))
        return {"hash": np.append(hashes, END)[counts > 0], "count": counts[counts > 0]}

    partial_counts = map_chunks(
        texts, count_chunk, "hash long, count long", CHUNK_BYTES
    )
    return partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))


def _select_top_words(word_counts: DataFrame, limit: int) -> DataFrame:
    """Return ``hash`` and ``id`` for up to ``limit`` words, most frequent first, taking whole log-count buckets."""
    candidates = word_counts.where("hash < 0 AND count > 1").withColumn(
        "band", F.floor(8 * F.log2("count"))
    )
    buckets = sorted(
        candidates.groupBy("band").agg(F.count("*")).collect(), reverse=True
    )
    running_totals = accumulate(size for _, size in buckets)
    top_words = candidates.where(
        F.col("band").isin(
            [row[0] for row, n in zip(buckets, running_totals) if n <= limit]
        )
    )
    sorted_words = top_words.repartition(1).sortWithinPartitions(
        F.desc("count"), "hash"
    )
    return sorted_words.select(
        "hash", (END + 1 + F.monotonically_increasing_id()).alias("id")
    )


def _broadcast_frequent_words(frequent_words: DataFrame) -> Broadcast:
    return frequent_words.sparkSession.sparkContext.broadcast(
        frequent_words.toArrow().sort_by("id")["hash"].to_numpy()
    )


def _build_unigrams(word_counts: DataFrame, frequent_words: DataFrame) -> DataFrame:
    return word_counts.join(frequent_words, "hash", "left").select(
        F.coalesce("id", "hash").alias("w1"), "count"
    )


def _count_ngrams(
    texts: DataFrame, order: int, frequent_bc: Broadcast, n_shards: int
) -> DataFrame:
    """Pre-aggregate counts so that a frequent n-gram is shuffled only once per chunk, then sum them per shard."""
    columns = [*word_columns(1, order), "count"]

    def count_chunk(chunk: pa.RecordBatch) -> dict:
        ngrams, inverse = deduplicate_ngrams(
            Tokens.of_texts(chunk["text"], frequent_bc.value).grams(order)
        )
        partial_counts = np.vstack([ngrams, np.bincount(inverse)])
        shard_blocks = {
            shard: compress_block(partial_counts[:, indices])
            for shard, indices in group_by_shard(ngrams, n_shards)
        }
        return {"shard": list(shard_blocks), "block": list(shard_blocks.values())}

    def merge_counts(shard: pa.Table) -> pa.Table:
        partial_counts = decompress_blocks(shard["block"].to_pylist(), order + 1)
        ngrams, inverse = deduplicate_ngrams(partial_counts[:order])
        return pa.table(
            [*ngrams, np.bincount(inverse, partial_counts[order]).astype(np.int64)],
            columns,
        )

    blocks = map_chunks(texts, count_chunk, "shard long, block binary", CHUNK_BYTES)
    return blocks.groupBy("shard").applyInArrow(
        merge_counts, ", ".join(f"{name} long" for name in columns)
    )


def _discounted_count(discounts: list[float]) -> Column:
    count = F.col("count")
    return F.when(
        count < len(discounts), F.lit(discounts)[count.cast("int")]
    ).otherwise(count)


def _compute_backoff_weights(
    ngrams: DataFrame, order: int, lower_tables: tuple[DataFrame, DataFrame] | None
) -> DataFrame:
    """Compute each context's total and back-off weight, using the n-gram and context tables one order lower."""
    context_cols = word_columns(1, order - 1)
    lower_context_cols = word_columns(2, order - 1)
    aggregations = [
        F.sum("count").alias("seen"),
        F.sum(F.col("count") - F.col("kept")).alias("freed"),
    ]
    if lower_tables is None:
        contexts = ngrams.agg(*aggregations).fillna(0)
        remaining_lower_mass = F.lit(1)
    else:
        suffixes = (
            lower_tables[0]
            .select(*context_cols, "kept")
            .toDF(*word_columns(2, order), "kept_below")
        )
        contexts = ngrams.join(suffixes, word_columns(2, order)).groupBy(*context_cols)
        contexts = contexts.agg(*aggregations, F.sum("kept_below").alias("kept_below"))
        lower_totals = (
            lower_tables[1].drop("log_backoff").toDF(*lower_context_cols, "total_below")
        )
        contexts = skew_aware_join(contexts, lower_totals, lower_context_cols, "inner")
        remaining_lower_mass = 1 - F.col("kept_below") / F.col("total_below")

    # A context with no discounted counts leaves no mass for unseen words, so add a pseudocount of one.
    pseudocount = (F.col("freed") == 0).cast("long")
    total = F.col("seen") + pseudocount
    backoff = (F.col("freed") + pseudocount) / total / remaining_lower_mass
    return contexts.select(
        *context_cols, total.alias("total"), F.log10(backoff).alias("log_backoff")
    )
