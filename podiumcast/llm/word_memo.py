"""Cache token ids per distinct word for tokenizers that encode words independently."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from podiumcast.llm.text import MEGABYTE, as_lists, list_bounds, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_CACHE_BYTES = 48 * MEGABYTE
ID_LIST_TYPE = pa.list_(pa.int32())

Encode = Callable[[pa.StringArray], pa.ListArray]


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast the contents of a tokenizer file, defaulting to the one in ``TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR")
        path = f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def encodes_words_independently(tokenizer_json: str) -> bool:
    """Return whether the tokenizer has an end-of-word suffix, so it drops whitespace and needs no context."""
    return bool(json.loads(tokenizer_json)["model"].get("end_of_word_suffix"))


class CachedWordEncoder:
    """Encodes texts word by word, caching words and their token ids until ``max_bytes`` is reached.

    Frequent words appear early, so no eviction is needed.
    """

    def __init__(self, encode: Encode, max_bytes: int = MAX_CACHE_BYTES):
        self._encode, self._room = encode, max_bytes
        # Store entries in their original chunks so that the cache is never copied.
        self._words: list[pa.StringArray] = []
        self._ids: list[pa.ListArray] = []

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        distinct_words, word_indices, offsets = split_words(texts)
        ids_per_word = self._recall(distinct_words.cast(pa.string())).take(word_indices)
        return as_lists(ids_per_word.flatten(), list_bounds(ids_per_word)[offsets])

    def _recall(self, words: pa.StringArray) -> pa.ListArray:
        input_indices = pc.index_in(pa.chunked_array(self._words, pa.string()), words)
        hit_indices = input_indices.drop_null().to_numpy()
        cached_ids = pa.chunked_array(self._ids, ID_LIST_TYPE).filter(
            input_indices.is_valid()
        )

        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encode(new_words)
        if self._room > 0 and len(miss_indices):
            self._words.append(new_words)
            self._ids.append(new_ids)
            self._room -= new_words.nbytes + new_ids.nbytes
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )
