"""Vectorized canonical, length-limited Huffman coding of token ids for batches of documents.

Each document's codes are packed MSB-first and padded to a byte boundary. Ids are grouped into blocks
of ``BLOCK_TOKENS``, and each block's bit offset is stored as a checkpoint. A block can be decoded from
its checkpoint alone, so all blocks in a batch are decoded in lockstep, with one table lookup per step.
"""

from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np

from podiumcast.llm.text import lengths_to_offsets

BLOCK_TOKENS = 256
# A code plus a bit offset of up to seven must fit in the 32-bit window read by each decoding step.
LONGEST_CODE = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal prefix code lengths, limited to ``max_bits``. Unused ids get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). Ties favor the higher id.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= LONGEST_CODE or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} ids have no code of at most {max_bits} bits (limit: {LONGEST_CODE})"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights, leaf_masks = counts[:0], []
    for _ in range(max_bits):
        items = np.concatenate([counts[used_ids], weights[:-1:2] + weights[1::2]])
        order = np.argsort(items, kind="stable")
        weights = items[order]
        leaf_masks.append(order < len(used_ids))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for leaf_mask in reversed(leaf_masks):
        n_leaves = np.count_nonzero(leaf_mask[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


def block_counts(n_tokens: np.ndarray) -> np.ndarray:
    return -(-n_tokens // BLOCK_TOKENS)


class CanonicalCode:
    """A canonical Huffman code, defined by its code lengths. Codes are assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._longest = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._in_order = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._table_slots = 1 << (
            self._longest - lengths[self._in_order].astype(np.int64)
        )

    def encode(
        self, ids: np.ndarray, n_tokens: np.ndarray
    ) -> tuple[list[bytes], np.ndarray]:
        """Return each document's encoded bytes and all block checkpoints, as document-relative bit offsets."""
        doc_offsets = lengths_to_offsets(n_tokens)
        unpadded_offsets = lengths_to_offsets(self.lengths[ids])
        byte_offsets = lengths_to_offsets(
            -(-np.diff(unpadded_offsets[doc_offsets]) // 8)
        )
        positions = unpadded_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - unpadded_offsets[doc_offsets[:-1]], n_tokens
        )

        # A code may span two adjacent 32-bit words.
        word_indices = positions >> 5
        starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
        word_pairs = np.bitwise_or.reduceat(
            self._top_aligned[ids] >> (positions & 31).view(np.uint64), starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indices[starts]] = word_pairs >> 32
        words[word_indices[starts] + 1] |= word_pairs.astype(np.uint32)
        packed = words.astype(">u4").tobytes()

        doc_indices, token_offsets = _locate_blocks(n_tokens)
        checkpoints = (
            unpadded_offsets[doc_offsets[doc_indices] + token_offsets]
            - unpadded_offsets[doc_offsets[doc_indices]]
        )
        return [
            packed[start:stop] for start, stop in pairwise(byte_offsets.tolist())
        ], checkpoints

    def decode(
        self, packed: Sequence[bytes], checkpoints: np.ndarray, n_tokens: np.ndarray
    ) -> np.ndarray:
        """Decode all documents and return their concatenated token ids."""
        doc_indices, token_offsets = _locate_blocks(n_tokens)
        bit_offsets = (
            8
            * lengths_to_offsets([len(doc_bytes) for doc_bytes in packed])[doc_indices]
            + checkpoints
        )
        sizes = np.minimum(n_tokens[doc_indices] - token_offsets, BLOCK_TOKENS)
        return self.decode_blocks(b"".join(packed), bit_offsets, sizes)

    def decode_blocks(
        self, packed: bytes, bit_offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode any subset of blocks, reading ``sizes[i]`` ids starting at ``bit_offsets[i]``."""
        # Overlapping 32-bit windows, one starting at each byte.
        windows = np.ndarray(
            len(packed) + 1, ">u4", packed + bytes(4), strides=(1,)
        ).astype(np.uint32)
        positions = bit_offsets.astype(np.int64)
        decoded = np.empty((sizes.max(initial=0), len(sizes)), np.int32)
        for step_ids in decoded:
            lookahead = windows.take(positions >> 3, mode="clip") << (
                positions & 7
            ).astype(np.uint32)
            self._table.take(
                lookahead >> (32 - self._longest), mode="clip", out=step_ids
            )
            positions += self.lengths[step_ids]
        return decoded.T[np.arange(len(decoded)) < sizes[:, None]]

    @cached_property
    def _top_aligned(self) -> np.ndarray:
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._in_order] = lengths_to_offsets(self._table_slots)[:-1].view(
            np.uint64
        ) << (64 - self._longest)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table mapping each bit pattern of the maximum code length to the first id it encodes."""
        return np.repeat(self._in_order.astype(np.int32), self._table_slots)


def _locate_blocks(n_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's document index and its token offset within that document."""
    counts = block_counts(n_tokens)
    doc_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        doc_indices,
        (np.arange(len(doc_indices)) - lengths_to_offsets(counts)[doc_indices])
        * BLOCK_TOKENS,
    )
