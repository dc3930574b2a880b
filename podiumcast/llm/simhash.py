"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002) of word shingles."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podiumcast.execution import stage_as_parquet
from podiumcast.llm.text import as_utf8, select_id_and_text, map_chunks
from podiumcast.llm.vantage_tree import MAX_SHARD_ROWS, find_spanning_edges
from podiumcast.operators.components import connected_components
from podiumcast.operators.relational import skew_aware_join, join_lookup, aggregate_by

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_HASH_BATCH_SIZE = 2**15


def shingle_hashes(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash each ASCII-lowercased word shingle with XXH64. A text with too few words forms one shingle."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed 64-bit fingerprint of the bits that are set in more than half of the shingle hashes."""
    hashes = shingle_hashes(text, shingle_words)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``, which is zero for a text without words."""

    def fingerprint_chunk(chunk: pa.RecordBatch) -> dict:
        fingerprints = [
            compute_simhash(text, shingle_words) for text in as_utf8(chunk["text"])
        ]
        return {
            "doc_id": chunk["doc_id"],
            "fingerprint": pa.array(fingerprints, pa.int64()),
        }

    return map_chunks(
        select_id_and_text(docs), fingerprint_chunk, "doc_id long, fingerprint long"
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_shard_rows: int = MAX_SHARD_ROWS,
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each connected component of similar fingerprints.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost. A row with
    a null ``doc_id`` adds no edges and only gets a component from a row with an identical fingerprint.
    """
    fingerprints = stage_as_parquet(fingerprints)
    points = stage_as_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).dropna()
    )
    roots = connected_components(
        find_spanning_edges(points, max_distance, max_shard_rows), scope=[]
    )
    components = points.join(roots, points["id"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "id").alias("component_id")
    )
    return skew_aware_join(fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near duplicates and return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Null and empty texts have fingerprint zero and form one group. Long texts are not truncated,
    duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    return cluster_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate group, with all its columns.

    At most one row is kept per ``doc_id``. Rows with a null ``doc_id`` are all kept.
    """
    groups = find_near_duplicates(docs, shingle_words, max_distance).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = aggregate_by(
        groups, ["doc_id"], copies="count(*)", is_first="any(doc_id = component_id)"
    )
    duplicates = stage_as_parquet(id_stats.filter("copies > 1 OR NOT is_first"))
    keyed = docs.select("doc_id", F.struct("*").alias("row"))
    deduped = join_lookup(
        keyed, duplicates.select("doc_id"), ["doc_id"], "left_anti", width=0.1
    )
    repeated_ids = duplicates.filter("is_first").select("doc_id")
    if not repeated_ids.isEmpty():
        deduped = deduped.union(
            join_lookup(keyed, repeated_ids, ["doc_id"], "left_semi").dropDuplicates(
                ["doc_id"]
            )
        )
    return deduped.select("row.*")
