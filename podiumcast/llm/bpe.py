"""Encode documents to token ids and decode them using streaming BPE, without a shuffle.

``tokenizer_path`` points to a byte-level BPE file from the ``tokenizers`` library, and the ids match
that library's output. Special tokens already in the text are recognized, but none are added.
"""

from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podiumcast.llm.bpe_stream import Decoder, Encoder, MergeList
from podiumcast.llm.text import MEGABYTE, as_lists, select_id_and_text, map_chunks
from podiumcast.llm.word_memo import (
    CachedWordEncoder,
    encodes_words_independently,
    broadcast_tokenizer,
)

# Number of characters or token ids passed to the encoder or decoder per call.
STREAM_CHUNK_SIZE = 8192


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize each document and return its ``doc_id`` and token ``ids``.

    Null or empty text produces an empty array, and long text is not truncated. Rows with a duplicate or
    null id are encoded independently. Extra columns are ignored, and empty input produces empty output.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "ids": _get_codec(definition.value, True).encode(batch["text"]),
        }

    return map_chunks(
        select_id_and_text(docs), encode_batch, "doc_id long, ids array<int>"
    )


def decode(
    encoded_docs: DataFrame, tokenizer_path: str | None = None, readable: bool = True
) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``. Null and unknown token ids are skipped.

    See ``Decoder`` for ``readable``.
    """
    definition = broadcast_tokenizer(encoded_docs.sparkSession, tokenizer_path)

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "text": _get_codec(definition.value, readable).decode(batch["ids"]),
        }

    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
    df = encoded_docs.select(F.col("doc_id").cast("long"), ids.alias("ids"))
    return map_chunks(df, decode_batch, "doc_id long, text string", MEGABYTE, "ids")


def round_trip(
    docs: DataFrame, tokenizer_path: str | None = None, readable: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``decoded`` text in one pass, to show how tokenization alters a corpus."""
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def round_trip_batch(batch: pa.RecordBatch) -> dict:
        codec = _get_codec(definition.value, readable)
        ids = codec.encode(batch["text"])
        return {"doc_id": batch["doc_id"], "ids": ids, "decoded": codec.decode(ids)}

    return map_chunks(
        select_id_and_text(docs),
        round_trip_batch,
        "doc_id long, ids array<int>, decoded string",
    )


class _Codec:
    """Applies the streaming encoder and decoder to Arrow arrays."""

    def __init__(self, definition: str, readable: bool):
        self._merges = MergeList(definition)
        self._decoder = Decoder(self._merges, readable)
        self.encode = (
            CachedWordEncoder(self._stream)
            if encodes_words_independently(definition)
            else self._stream
        )

    def _stream(self, texts: pa.StringArray) -> pa.ListArray:
        encoder = Encoder(self._merges)
        ids = array("i")
        offsets = [0]
        for text in texts.to_numpy(zero_copy_only=False):
            for chunk, final in _iter_chunks(text):
                ids.fromlist(encoder.feed(chunk, final))
            offsets.append(len(ids))
        return as_lists(np.array(ids, np.int32), np.array(offsets))

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        texts = []
        for ids in id_lists.to_numpy(zero_copy_only=False):
            texts.append(
                "".join(
                    self._decoder.feed(chunk.tolist(), final)
                    for chunk, final in _iter_chunks(ids)
                )
            )
        return pa.array(texts, pa.string())


def _iter_chunks(sequence: Sequence) -> Iterator[tuple[Sequence, bool]]:
    """Yield ``(chunk, final)`` pairs, where ``final`` marks the last chunk."""
    for start in range(0, len(sequence), STREAM_CHUNK_SIZE):
        yield sequence[
            start : start + STREAM_CHUNK_SIZE
        ], start + STREAM_CHUNK_SIZE >= len(sequence)


@lru_cache(maxsize=1)
def _get_codec(definition: str, readable: bool) -> _Codec:
    """Return the Python worker's cached codec, so its word cache is reused across tasks."""
    return _Codec(definition, readable)
