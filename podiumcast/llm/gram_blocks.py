"""Pack n-grams into compressed blocks, one per task chunk and shard.

Shuffling one row per n-gram moves several times the size of the corpus. Instead, a block stores all
of a chunk's n-grams for one shard in a sorted, columnar layout, at about two bytes per word.

Tables in this module are integer arrays of shape ``(num_columns, num_rows)``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard

from podiumcast.llm.text import lengths_to_offsets

# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Values are packed into three bytes. This sentinel marks an overflow value, stored in full at the end of the block.
_WIDE = 2**24 - 1


def compress_block(table: np.ndarray) -> bytes:
    """Compress each byte plane of each column separately, since their value distributions differ."""
    clipped = np.minimum(table.view(np.uint64), _WIDE).astype("<u4", order="C")
    overflow = table[clipped == _WIDE].astype("<i8")
    planes = [
        column.view(np.uint8)[byte_index::4]
        for column in clipped
        for byte_index in range(3)
    ]
    compressor = zstandard.ZstdCompressor(1).compressobj(
        3 * clipped.size + overflow.nbytes
    )
    parts = [table.shape[1].to_bytes(4, "little")]
    for plane in [*planes, overflow]:
        parts += [
            compressor.compress(plane.tobytes()),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*parts, compressor.flush()])


def decompress_blocks(blocks: Iterable[bytes], num_columns: int) -> np.ndarray:
    """Decompress the blocks and concatenate them into one table."""
    tables = [np.empty((num_columns, 0), np.int64)]
    for block in blocks:
        num_rows = int.from_bytes(block[:4], "little")
        payload = zstandard.decompress(block[4:])
        planes = np.frombuffer(payload, np.uint8, 3 * num_columns * num_rows).reshape(
            num_columns, 3, num_rows
        )
        low, middle, high = planes.astype(np.int32).swapaxes(0, 1)
        table = (low | middle << 8 | high << 16).astype(np.int64)
        table[table == _WIDE] = np.frombuffer(payload, "<i8", offset=planes.size)
        tables.append(table)
    return np.concatenate(tables, axis=1)


def ngram_sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return an integer sort key per n-gram that preserves lexicographic order."""
    keys = np.zeros(ngrams.shape[1], np.int64)
    key_range = 1
    for column in ngrams:
        ranks, unique_values = pd.factorize(column, sort=True)
        if key_range * len(unique_values) >= 2**63:
            keys, unique_keys = pd.factorize(keys, sort=True)
            key_range = len(unique_keys)
        keys = keys * len(unique_values) + ranks
        key_range = key_range * len(unique_values)
    return keys


def deduplicate_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the index of each input n-gram among them."""
    keys, inverse_indices = np.unique(ngram_sort_keys(ngrams), return_inverse=True)
    distinct = np.empty((len(ngrams), len(keys)), np.int64)
    distinct[:, inverse_indices] = ngrams
    return distinct, inverse_indices


def group_by_shard(
    ngrams: np.ndarray, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition the n-grams and yield ``(shard_id, indices)`` for each non-empty shard, in ascending order.

    The hash covers the whole n-gram, so frequent words do not cause skew.
    """
    hashes = np.zeros(ngrams.shape[1], np.uint64)
    for column in ngrams:
        hashes = (hashes ^ (hashes >> 29) ^ column.view(np.uint64)) * _HASH_MULTIPLIER
    shard_ids = ((hashes >> 32) * num_shards >> 32).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    offsets = lengths_to_offsets(np.bincount(shard_ids))
    for shard_id in np.flatnonzero(np.diff(offsets)).tolist():
        yield shard_id, order[offsets[shard_id] : offsets[shard_id + 1]]
