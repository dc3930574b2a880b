"""Read and write a corpus's token ids as Huffman-coded files, in ascending ``doc_id`` order.

A token directory contains three Parquet tables, so that Spark can commit them on any storage:

``code``
    ``id`` and ``bits``: the code lengths, which define the canonical Huffman code.
``shards``
    One file per range of documents. Each row has ``doc_id``, ``n_tokens``, the encoded ids in ``packed``,
    the bit offsets of their blocks in ``checkpoints``, ``shard`` and ``start_in_shard``.
``index``
    ``shard`` and ``shard_start``, the number of ids in earlier shards. This table is written last.
"""

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from podiumcast.execution import shared_folder, stage_as_parquet
from podiumcast.llm.huffman import CanonicalCode, block_counts, compute_code_lengths
from podiumcast.llm.text import (
    MEGABYTE,
    as_lists,
    select_id_and_text,
    list_bounds,
    map_chunks,
    lengths_to_offsets,
)
from podiumcast.llm.word_memo import (
    ID_LIST_TYPE,
    Encode,
    CachedWordEncoder,
    encodes_words_independently,
    broadcast_tokenizer,
)
from podiumcast.operators.relational import join_lookup
from podiumcast.sources.filesystem import Location, TempDirectory

# Limits the decoding table to one megabyte.
MAX_CODE_BITS = 18

_ENCODED_SCHEMA = "doc_id long, n_tokens long, checkpoints array<long>, packed binary"
_SHARD_SCHEMA = f"{_ENCODED_SCHEMA}, start_in_shard long"
_WORDS_PER_CALL = 128


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    end_id: int,
    tokenizer_path: str | None = None,
    max_bits: int = MAX_CODE_BITS,
) -> None:
    """Tokenize every text, append ``end_id``, and write the ids to a new or empty ``output_dir``.

    A single Huffman code is built from corpus-wide id counts. A null or empty text yields only the end id.
    Rows with a null ``doc_id`` sort first, and rows with the same ``doc_id`` are all written, ordered by a
    hash of their token ids. Long texts are not truncated, other columns are ignored, and empty input
    produces a directory that reads back as empty.
    """
    spark = docs.sparkSession
    if Location(spark, output_dir).listing():
        raise FileExistsError(f"{output_dir} is not empty")
    definition = broadcast_tokenizer(spark, tokenizer_path)
    vocab_size = (
        max(end_id, *Tokenizer.from_str(definition.value).get_vocab().values()) + 1
    )
    id_dtype = np.min_scalar_type(vocab_size - 1)

    tokenized_dir, encoded_dir = (
        TempDirectory(spark, shared_folder(spark)) for _ in range(2)
    )
    try:
        tokenized = stage_as_parquet(
            _tokenize_documents(docs, definition, end_id, id_dtype), str(tokenized_dir)
        )
        code_lengths = compute_code_lengths(
            _count_token_ids(tokenized, vocab_size, id_dtype), max_bits
        )
        # Encode before sorting to minimize the shuffle size.
        encoded = stage_as_parquet(
            _huffman_encode(tokenized, CanonicalCode(code_lengths), id_dtype),
            str(encoded_dir),
        )
        tokenized_dir.discard()
        ordered = encoded.repartitionByRange("doc_id", F.xxhash64("packed"))
        ordered = ordered.sortWithinPartitions("doc_id", F.xxhash64("packed"))
        with_offsets = ordered.mapInArrow(
            _with_start_offsets, _SHARD_SCHEMA
        ).withColumn("shard", F.spark_partition_id())
        shards = stage_as_parquet(with_offsets, f"{output_dir}/shards")
    finally:
        tokenized_dir.discard()
        encoded_dir.discard()

    used_ids = np.flatnonzero(code_lengths)
    code_table = pa.table(
        {
            "id": used_ids.astype(np.int32),
            "bits": code_lengths[used_ids].astype(np.int32),
        }
    )
    spark.createDataFrame(code_table).coalesce(1).write.parquet(f"{output_dir}/code")
    shard_sizes = shards.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{output_dir}/index"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode a token directory to ``doc_id``, ``start``, ``n_tokens``, ``ids`` and ``packed_bytes``.

    ``start`` is the total number of ids in all earlier documents. ``ids`` holds little-endian unsigned
    32-bit integers, the format that training data loaders memory-map.
    """
    if not Location(spark, f"{input_dir}/index").listing():
        raise FileNotFoundError(f"{input_dir} holds no finished token files")
    code_table = spark.read.parquet(f"{input_dir}/code").toArrow()
    code_lengths = np.zeros(code_table["id"].to_numpy().max(initial=0) + 1, np.uint8)
    code_lengths[code_table["id"].to_numpy()] = code_table["bits"].to_numpy()
    code = CanonicalCode(code_lengths)

    def decode(chunk: pa.RecordBatch) -> dict:
        n_tokens = chunk["n_tokens"].to_numpy()
        packed = chunk["packed"].to_pylist()
        ids = code.decode(packed, chunk["checkpoints"].flatten().to_numpy(), n_tokens)
        return {
            **{name: chunk[name] for name in ("doc_id", "start", "n_tokens")},
            "ids": _as_binary(ids.astype("<u4"), lengths_to_offsets(n_tokens)),
            "packed_bytes": pa.array(map(len, packed), pa.int64()),
        }

    shards = join_lookup(
        spark.read.parquet(f"{input_dir}/shards"),
        spark.read.parquet(f"{input_dir}/index"),
        ["shard"],
    )
    with_offsets = shards.withColumn(
        "start", F.col("shard_start") + F.col("start_in_shard")
    )
    schema = "doc_id long, start long, n_tokens long, ids binary, packed_bytes long"
    return map_chunks(with_offsets, decode, schema, MEGABYTE, "packed")


@lru_cache(maxsize=1)
def _get_library_encoder(definition: str) -> Encode:
    """Return one encoder per Python worker, so that its cache is reused across the worker's tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.StringArray) -> pa.ListArray:
        id_lists = (
            tokenizer.encode(text.as_py(), add_special_tokens=False).ids
            for text in texts
        )
        return pa.array([np.array(ids, np.int32) for ids in id_lists], ID_LIST_TYPE)

    if not encodes_words_independently(definition):
        return encode_texts

    # Joining words into one input halves the cost of encoding them. A special space token delimits them.
    tokenizer.add_special_tokens([" "])

    def encode_words(words: pa.StringArray) -> pa.ListArray:
        ids = array("i")
        for word_batch in batched(
            words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        ):
            (encoding,) = tokenizer.encode_batch_fast(
                [" ".join([*word_batch, ""])], add_special_tokens=False
            )
            ids.fromlist(encoding.ids)
        space_positions = np.flatnonzero(np.equal(ids, tokenizer.token_to_id(" ")))
        return as_lists(
            np.delete(ids, space_positions),
            lengths_to_offsets(np.diff(space_positions, prepend=-1) - 1),
        )

    return CachedWordEncoder(encode_words)


def _tokenize_documents(
    docs: DataFrame, definition: Broadcast, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    def tokenize(chunk: pa.RecordBatch) -> dict:
        id_lists = _get_library_encoder(definition.value)(chunk["text"])
        offsets = list_bounds(id_lists)
        ids = np.insert(
            id_lists.flatten().to_numpy().astype(id_dtype), offsets[1:], end_id
        )
        n_tokens = np.diff(offsets) + 1
        return {
            "doc_id": chunk["doc_id"],
            "n_tokens": n_tokens,
            "ids": _as_binary(ids, lengths_to_offsets(n_tokens)),
        }

    return map_chunks(
        select_id_and_text(docs),
        tokenize,
        "doc_id long, n_tokens long, ids binary",
        8 * MEGABYTE,
    )


def _count_token_ids(
    tokenized: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Count each token id across the corpus. Collects at most one row per vocabulary id to the driver."""

    def count_ids(chunk: pa.RecordBatch) -> dict:
        chunk_counts = np.bincount(_from_binary(chunk["ids"], id_dtype))
        return {"id": np.flatnonzero(chunk_counts), "n": chunk_counts[chunk_counts > 0]}

    partial_counts = map_chunks(
        tokenized.select("ids"), count_ids, "id long, n long", 8 * MEGABYTE, "ids"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _huffman_encode(
    tokenized: DataFrame, code: CanonicalCode, id_dtype: np.dtype
) -> DataFrame:
    def encode(chunk: pa.RecordBatch) -> dict:
        n_tokens = chunk["n_tokens"].to_numpy()
        packed, checkpoints = code.encode(
            _from_binary(chunk["ids"], id_dtype), n_tokens
        )
        return {
            "doc_id": chunk["doc_id"],
            "n_tokens": n_tokens,
            "checkpoints": as_lists(
                checkpoints, lengths_to_offsets(block_counts(n_tokens))
            ),
            "packed": pa.array(packed, pa.binary()),
        }

    return map_chunks(tokenized, encode, _ENCODED_SCHEMA, MEGABYTE // 4, "ids")


def _with_start_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    next_offset = 0
    for batch in batches:
        offsets = next_offset + lengths_to_offsets(batch["n_tokens"].to_numpy())
        next_offset = offsets[-1]
        yield batch.append_column("start_in_shard", pa.array(offsets[:-1]))


def _as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return pa.array(
        [ids[start:stop].tobytes() for start, stop in pairwise(offsets.tolist())],
        pa.binary(),
    )


def _from_binary(column: pa.BinaryArray, id_dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), id_dtype)
