"""Score texts with a Katz model that is too large to fit on a single executor.

Each chunk of texts sends its distinct n-grams to the shards that own them, and the shards respond with
the matching table entries. The chunk's task can then run the back-off recursion locally for every
token. A frequent n-gram is requested only once per chunk, which avoids hot keys. This follows the
batched requests of Brants et al., "Large Language Models in Machine Translation" (2007).
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podiumcast.execution import stage_as_parquet
from podiumcast.llm.gram_blocks import (
    group_by_shard,
    deduplicate_ngrams,
    ngram_sort_keys,
    compress_block,
    decompress_blocks,
)
from podiumcast.llm.katz import (
    CHUNK_BYTES,
    START,
    KatzModel,
    Tokens,
    shard_count,
    word_columns,
)
from podiumcast.llm.text import MEGABYTE, select_id_and_text, map_chunks

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

_MESSAGE_SCHEMA = "shard long, order long, chunk long, block binary"


class _NgramStats(NamedTuple):
    """Model statistics for a chunk's n-grams of one order. Values are zero for n-grams not in the model.

    ``ending_at`` holds each token's index into the statistics arrays, and ``before`` the previous token's.
    """

    ending_at: np.ndarray
    before: np.ndarray
    count: np.ndarray
    total: np.ndarray
    log_backoff: np.ndarray


class _BackoffScorer(NamedTuple):
    """Back-off scorer holding the model's fixed-size state: the discounts and the empty context's statistics."""

    discounts: list[list[float]]
    total: int
    log_unknown: float

    def log_probability(
        self, stats_by_order: Sequence[_NgramStats], positions: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probabilities of the tokens at ``positions``, using the orders in ``stats_by_order``."""
        *lower_stats, stats = stats_by_order
        count = stats.count[stats.ending_at[positions]]
        log_probs = np.empty(len(positions))
        seen = count > 0
        if lower_stats:
            contexts = lower_stats[-1]
            unseen_positions = positions[~seen]
            total = contexts.total[contexts.before[positions[seen]]]
            log_backoff = contexts.log_backoff[contexts.before[unseen_positions]]
            log_probs[~seen] = log_backoff + self.log_probability(
                lower_stats, unseen_positions
            )
        else:
            total, log_probs[~seen] = self.total, self.log_unknown
        discounts = np.array(self.discounts[len(lower_stats)])
        count = count[seen]
        log_probs[seen] = np.log10(
            np.where(count < len(discounts), discounts.take(count, mode="clip"), count)
            / total
        )
        return log_probs


def score_texts(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the text, including its end token. ``base_score`` is the same
    under a unigram baseline with additive smoothing. A null or empty text counts as one end token. Long
    texts are not truncated, rows with duplicate or null ids are scored independently, and other columns
    are ignored. Empty input returns an empty DataFrame.
    """
    order = model.order
    scorer = _BackoffScorer(model.discounts, *model.contexts(0).first())
    vocab_size, n_train_tokens = (
        model.grams(1).selectExpr("count(*)", "coalesce(sum(count), 0)").first()
    )
    # Materialize the chunks so that requests and responses refer to the same data, even after a task retry.
    chunks = stage_as_parquet(_tokenize_chunks(docs, model))
    n_tokens = chunks.select(F.sum("n_tokens")).first()[0] or 0
    n_shards = shard_count(
        docs.sparkSession, max(1, order - 1) * (n_tokens + model.grams(order).count())
    )

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        tokens = Tokens(decompress_blocks(chunk["tokens"].to_pylist(), 1)[0])
        stats_by_order = [
            _decode_lookup_responses(tokens, n, n_shards, responses)
            for n in range(1, order + 1)
        ]
        counts = stats_by_order[0].count[stats_by_order[0].ending_at]
        starts = tokens.text_starts()
        base_log_probs = np.log10(
            (counts + BASE_SMOOTHING)
            / (n_train_tokens + BASE_SMOOTHING * (vocab_size + 1))
        )
        return pa.table(
            {
                "doc_id": chunk["doc_ids"].combine_chunks().flatten(),
                "n_tokens": np.diff(starts, append=len(counts)),
                "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                "base_score": np.add.reduceat(base_log_probs, starts),
                "score": np.add.reduceat(
                    scorer.log_probability(stats_by_order, np.arange(len(counts))),
                    starts,
                ),
            }
        )

    requests = _build_lookup_requests(chunks, order, n_shards)
    tables = _build_table_blocks(model, n_shards)
    responses = (
        requests.groupBy("shard")
        .cogroup(tables.groupBy("shard"))
        .applyInArrow(_lookup_ngrams, _MESSAGE_SCHEMA)
    )
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return (
        chunks.groupBy("chunk")
        .cogroup(responses.groupBy("chunk"))
        .applyInArrow(score_chunk, schema)
    )


def _tokenize_chunks(docs: DataFrame, model: KatzModel) -> DataFrame:
    frequent_bc = model.frequent()

    def tokenize(chunk: pa.RecordBatch) -> dict:
        ids = Tokens.of_texts(chunk["text"], frequent_bc.value).ids
        doc_ids = pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"])
        return {
            "doc_ids": doc_ids,
            "n_tokens": [len(ids)],
            "tokens": [compress_block(ids[None])],
        }

    chunks = map_chunks(
        select_id_and_text(docs),
        tokenize,
        "doc_ids array<long>, n_tokens long, tokens binary",
        CHUNK_BYTES,
    )
    return chunks.withColumn("chunk", F.monotonically_increasing_id())


def _extract_lookup_ngrams(tokens: Tokens, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's distinct n-grams and each token's index into them, then the all-``START`` n-gram's index."""
    return deduplicate_ngrams(
        np.hstack([tokens.grams(order), np.full((order, 1), START)])
    )


def _build_lookup_requests(chunks: DataFrame, order: int, n_shards: int) -> DataFrame:
    def build_requests(chunk: pa.RecordBatch) -> dict:
        tokens = Tokens(decompress_blocks(chunk["tokens"].to_pylist(), 1)[0])
        chunk_id, rows = chunk["chunk"][0].as_py(), []
        for n in range(1, order + 1):
            ngrams, _ = _extract_lookup_ngrams(tokens, n)
            rows += [
                (shard, n, chunk_id, compress_block(ngrams[:, indices]))
                for shard, indices in group_by_shard(ngrams, n_shards)
            ]
        return dict(zip(("shard", "order", "chunk", "block"), map(list, zip(*rows))))

    return map_chunks(
        chunks.select("chunk", "tokens"),
        build_requests,
        _MESSAGE_SCHEMA,
        chunk_size=1,
        sized_by="tokens",
    )


def _build_table_blocks(model: KatzModel, n_shards: int) -> DataFrame:
    """Shard the n-gram and context tables into blocks of n-gram, count, total and bit-cast back-off weight."""

    def build_order_blocks(order: int) -> DataFrame:
        columns = [*word_columns(1, order), "count", "total", "log_backoff"]

        def partition_chunk(chunk: pa.RecordBatch) -> dict:
            table = np.zeros((len(columns), len(chunk)), np.int64)
            for name in chunk.column_names:
                table[columns.index(name)] = chunk[name].to_numpy().view(np.int64)
            shard_blocks = {
                shard: compress_block(table[:, indices])
                for shard, indices in group_by_shard(table[:order], n_shards)
            }
            return {
                "shard": list(shard_blocks),
                "order": [order] * len(shard_blocks),
                "block": list(shard_blocks.values()),
            }

        entries = model.grams(order)
        if order < model.order:
            entries = entries.unionByName(
                model.contexts(order), allowMissingColumns=True
            ).fillna(0)
        return map_chunks(
            entries,
            partition_chunk,
            "shard long, order long, block binary",
            32 * MEGABYTE,
            sized_by=None,
        )

    return reduce(DataFrame.union, map(build_order_blocks, range(1, model.order + 1)))


def _lookup_ngrams(requests: pa.Table, tables: pa.Table) -> pa.Table:
    """Replace each block of requested n-grams with a block of their statistics, preserving order."""
    orders = requests["order"].to_numpy()
    blocks = requests["block"].to_pylist()
    for order in np.unique(orders).tolist():
        row_indices = np.flatnonzero(orders == order)
        requested = [
            decompress_blocks([blocks[row_index]], order) for row_index in row_indices
        ]
        entries = decompress_blocks(
            tables["block"].filter(tables["order"].to_numpy() == order).to_pylist(),
            order + 3,
        )
        inverse, keys = pd.factorize(
            ngram_sort_keys(np.hstack([entries[:order], *requested]))
        )
        stats = np.zeros((3, len(keys)), np.int64)
        offset = entries.shape[1]
        for column, values in zip(stats, entries[order:]):
            np.add.at(column, inverse[:offset], values)
        for row_index, ngrams in zip(row_indices, requested):
            blocks[row_index] = compress_block(
                stats[:, inverse[offset : offset + ngrams.shape[1]]]
            )
            offset += ngrams.shape[1]
    return requests.drop_columns("block").append_column(
        "block", pa.array(blocks, pa.binary())
    )


def _decode_lookup_responses(
    tokens: Tokens, order: int, n_shards: int, responses: pa.Table
) -> _NgramStats:
    ngrams, inverse = _extract_lookup_ngrams(tokens, order)
    order_responses = responses.filter(responses["order"].to_numpy() == order)
    shard_blocks = dict(
        zip(order_responses["shard"].to_pylist(), order_responses["block"].to_pylist())
    )
    stats = np.empty((3, ngrams.shape[1]), np.int64)
    for shard, indices in group_by_shard(ngrams, n_shards):
        stats[:, indices] = decompress_blocks([shard_blocks[shard]], 3)
    context_indices = np.roll(inverse[:-1], 1)
    context_indices[tokens.text_starts()] = inverse[-1]
    return _NgramStats(
        inverse[:-1], context_indices, stats[0], stats[1], stats[2].view(np.float64)
    )
