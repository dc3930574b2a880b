"""Helpers for processing text in size-bounded Arrow batches and splitting it into words."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podiumcast.execution import ensure_importable_on_workers

MEGABYTE = 2**20
# Per-row overhead added to the payload size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 32


def text_column() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_column().alias("text"),
        *extra_cols
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    chunk_size: int = 4 * MEGABYTE,
    sized_by: str | None = "text",
) -> DataFrame:
    """Apply ``func``, which returns a dict of output columns, to each chunk of rows.

    For variable-size rows, a chunk holds about ``chunk_size`` bytes or elements of the ``sized_by``
    column. This keeps task memory independent of the partition size and the number of long rows.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, chunk_size, sized_by):
            yield pa.record_batch(func(chunk))
            pa.default_memory_pool().release_unused()

    ensure_importable_on_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int, sized_by: str | None
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each chunk at the row that makes it reach ``chunk_size``."""
    buffer, remaining = [], chunk_size
    for batch in batches:
        offsets = lengths_to_offsets(
            np.full(len(batch), _ROW_BYTES)
            + (_lengths(batch[sized_by]) if sized_by else 0)
        )
        start = 0
        while start < len(batch):
            stop = min(
                len(batch), int(np.searchsorted(offsets, offsets[start] + remaining))
            )
            buffer.append(batch.slice(start, stop - start))
            remaining -= offsets[stop] - offsets[start]
            start = stop
            if remaining <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining = [], chunk_size
    if buffer:
        yield pa.concat_batches(buffer)


def _lengths(column: pa.Array) -> np.ndarray:
    return (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )(column).to_numpy()


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Words":
        encoded = lists.flatten().dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), list_bounds(lists))


def split_words(texts: pa.StringArray) -> Words:
    """Split texts into words on ASCII whitespace."""
    vocab, codes, offsets = Words.of_lists(pc.ascii_split_whitespace(texts))
    # Arrow yields an empty word where a text begins or ends with whitespace.
    empty_positions = np.flatnonzero(codes == vocab.index("").as_py())
    return Words(
        vocab,
        np.delete(codes, empty_positions),
        offsets - np.searchsorted(empty_positions, offsets),
    )


def as_utf8(texts: pa.StringArray) -> Iterator[bytes]:
    return (text.as_py() for text in texts.cast(pa.binary()))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive slices to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def list_bounds(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of the lists within ``lists.flatten()``."""
    return lengths_to_offsets(pc.list_value_length(lists).to_numpy())


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
