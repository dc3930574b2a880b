"""Streaming byte-pair encoding (BPE) and decoding, with memory use independent of text length.

Later input can change a token only through a chain of merges of increasing rank. The longest such
chain in a merge list gives its sufficient lookahead: a token is final once that many bytes of input
follow it. See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

import codecs
import heapq
import json
from collections.abc import Iterable, Sequence
from itertools import pairwise

import regex
from tokenizers import Tokenizer

# Characters of lookahead needed to confirm a word boundary, e.g. "'" may still become "'re".
_WORD_LOOKAHEAD = 4
# Matches the last character that NFC normalization cannot combine with preceding characters.
_LAST_STABLE = regex.compile(
    r"(?rV1)[\p{NFC_Quick_Check=Yes}&&\p{Canonical_Combining_Class=0}]"
)


class MergeList:
    """Merge rules, normalizer and pre-tokenizer loaded from a byte-level BPE tokenizer file."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        if model["type"] != "BPE" or "ByteLevel" not in json.dumps(
            config["pre_tokenizer"]
        ):
            raise ValueError("Only byte-level BPE tokenizers can be streamed")
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(
            map(regex.escape, self.special_ids), key=len, reverse=True
        )
        self.specials = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self.has_decoder = config["decoder"] is not None

        preprocessor = Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )
        self.normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self.split = preprocessor.pre_tokenizer.pre_tokenize_str

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = {
            (self.ids[left], self.ids[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [self.ids[left + right] for left, right in merges]
        self.widths = {
            token_id: len(token.removesuffix(self.word_end))
            for token, token_id in self.ids.items()
        }
        self.lookahead = self._sufficient_lookahead()

    def _sufficient_lookahead(self) -> int:
        """Compute how many bytes before the end of the input a token can start and still change."""
        lookaheads = dict.fromkeys(self.widths, 0)
        operand_ids = set()
        for (left, right), merged in zip(self._ranks, self._merged, strict=True):
            if merged in operand_ids:
                raise ValueError(
                    "No lookahead suffices if a merge needs the result of a later one"
                )
            operand_ids.update((left, right))
            lookaheads[left] = max(
                lookaheads[left], self.widths[left] + lookaheads[right]
            )
            lookaheads[merged] = max(lookaheads[merged], lookaheads[left])
        return max(lookaheads.values())

    def apply(self, symbols: Sequence[int]) -> list[int]:
        """Repeatedly merge the lowest-ranked adjacent pair, leftmost first, until no merge applies."""
        get_rank = self._ranks.get
        # Array-backed doubly linked list. The last element is the sentinel for both ends.
        tokens = [*symbols, None]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(tokens) + 1))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_rank((tokens[pos], tokens[right])) == rank:
                tokens[pos], tokens[right] = self._merged[rank], None
                left, right = prev_pos[pos], next_pos[right]
                next_pos[pos], prev_pos[right] = right, pos
                if (rank := get_rank((tokens[left], tokens[pos]))) is not None:
                    heapq.heappush(heap, (rank, left))
                if (rank := get_rank((tokens[pos], tokens[right]))) is not None:
                    heapq.heappush(heap, (rank, pos))
        return [token for token in tokens if token is not None]


class Encoder:
    """Incremental encoder that emits token ids once they are final, matching non-streaming output.

    It buffers a possible special token prefix, the last character with its combining marks,
    and up to twice the lookahead of an incomplete word.
    """

    def __init__(self, merges: MergeList):
        self._merges = merges
        self._special_lookahead = max(map(len, merges.special_ids), default=1) - 1
        self._raw = ""
        self._normalized = ""
        self._symbols = []

    @property
    def held(self) -> int:
        return len(self._raw) + len(self._normalized) + len(self._symbols)

    def feed(self, chunk: str, final: bool = False) -> list[int]:
        """Consume ``chunk`` and return the newly finalized ids. ``final`` flushes and resets the encoder."""
        parts = self._merges.specials.split(self._raw + chunk)
        ids = []
        remainder = parts.pop()
        for i in range(0, len(parts), 2):
            ids += [
                *self._words(parts[i], True),
                self._merges.special_ids[parts[i + 1]],
            ]
        split_pos = len(remainder)
        if not final:
            stable_match = _LAST_STABLE.search(
                remainder, 0, max(0, len(remainder) - self._special_lookahead + 1)
            )
            split_pos = stable_match.start() if stable_match else 0
        self._raw = remainder[split_pos:]
        return ids + self._words(remainder[:split_pos], final)

    def _words(self, raw_text: str, final: bool) -> list[int]:
        merges, ids = self._merges, []
        text = self._normalized + merges.normalize(raw_text)
        stable_end = len(text) if final else max(0, len(text) - _WORD_LOOKAHEAD)
        for pre_token, (start, end) in merges.split(text):
            if end > stable_end:
                # Buffer enough of a long word for the pre-tokenizer to classify the rest of it the same way.
                stable_end = (
                    stable_end - 1
                    if start < stable_end - _WORD_LOOKAHEAD
                    else min(start, stable_end)
                )
                ids += self._continue_word(
                    pre_token[: len(text[start:stable_end].encode())]
                )
                break
            symbols = [*self._symbols, *map(merges.ids.get, pre_token)]
            symbols[-1], self._symbols = merges.ids[pre_token[-1] + merges.word_end], []
            ids += merges.apply(symbols) if len(symbols) > 1 else symbols
        self._normalized = text[stable_end:]
        return ids

    def _continue_word(self, fragment: str) -> list[int]:
        merges, ids, emitted_bytes = self._merges, [], 0
        self._symbols += map(merges.ids.get, fragment)
        if len(self._symbols) > 2 * merges.lookahead:
            for token_id in merges.apply(self._symbols):
                if (
                    emitted_bytes + merges.widths[token_id]
                    > len(self._symbols) - merges.lookahead
                ):
                    break
                ids.append(token_id)
                emitted_bytes += merges.widths[token_id]
            del self._symbols[:emitted_bytes]
        return ids


class Decoder:
    """Incremental decoder that buffers only an incomplete UTF-8 sequence and a trailing separator.

    With ``readable``, tokens are decoded to their original bytes, and end-of-word suffixes become spaces.
    Otherwise, if the tokenizer file defines no decoder, the output matches the ``tokenizers`` library:
    literal token strings joined by spaces.
    """

    def __init__(self, merges: MergeList, readable: bool):
        readable = readable or merges.has_decoder
        self._separator = b" " if merges.word_end or not readable else b""
        char_to_byte = _build_char_to_byte_map()

        def to_original_bytes(token: str) -> bytes:
            stem = token.removesuffix(merges.word_end)
            return bytes(map(char_to_byte.get, stem)) + b" " * (stem != token)

        def to_literal_bytes(token: str) -> bytes:
            return token.encode() + self._separator

        token_to_bytes = to_original_bytes if readable else to_literal_bytes
        self._bytes = {
            token_id: token_to_bytes(token) for token, token_id in merges.ids.items()
        }
        self._bytes |= {
            token_id: to_literal_bytes(token)
            for token, token_id in merges.special_ids.items()
        }
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        self._owed = b""

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        """Return the characters completed by ``ids``. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        pending = self._owed + b"".join(filter(None, map(self._bytes.get, ids)))
        ready = pending.removesuffix(self._separator)
        self._owed = b"" if final else pending[len(ready) :]
        return self._utf8.decode(ready, final)


def _build_char_to_byte_map() -> dict[str, int]:
    """Map the byte-level BPE alphabet to byte values.

    Printable Latin-1 characters other than space map to themselves. Other bytes use code points from U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(code_point): byte for code_point, byte in enumerate(remapped, 256)
    }
