"""A Feistel cipher over mixed-radix numbers, implemented as a Spark column expression.

Digits are split into two halves by even and odd position. Each round adds a SHA-256 hash of the key
and one half to every digit of the other half, modulo that digit's radix. Subtracting the same values
in reverse order inverts the cipher, so it is a bijection for any mix of radices and needs no
cycle walking. See Bellare, Rogaway and Spies, "The FFX Mode of Operation" (2010), for the scheme.
"""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from podiumcast.llm.expressions import let

ROUNDS = 10


class Cipher:
    """A permutation keyed by ``secret``. Set ``inverse`` to decrypt."""

    def __init__(self, secret: str, inverse: bool = False):
        if not secret:
            raise ValueError("The secret must not be empty")
        self._key = hashlib.sha256(secret.encode()).hexdigest()
        self._sign = -1 if inverse else 1

    def permute(self, digits: Column, radices: Column, tweak: Column) -> Column:
        """Encrypt or decrypt an array with ``0 <= digits[i] < radices[i]``. ``tweak`` selects the permutation."""

        def run_rounds(bound_radices: Column) -> Column:
            def apply_round(state: Column, round_index: Column) -> Column:
                fixed_half = F.filter(state, lambda _, i: i % 2 != round_index % 2)
                seed = F.concat_ws(
                    "|",
                    F.lit(self._key),
                    tweak,
                    _join_with_commas(bound_radices),
                    round_index,
                    _join_with_commas(fixed_half),
                )
                return let(
                    seed,
                    lambda bound_seed: self._shifted(
                        state, bound_radices, round_index % 2, bound_seed
                    ),
                )

            rounds = F.lit(list(range(ROUNDS))[:: self._sign])
            return F.aggregate(rounds, digits.cast("array<long>"), apply_round)

        return let(radices, run_rounds)

    def _shifted(
        self, state: Column, radices: Column, parity: Column, seed: Column
    ) -> Column:
        def shift_digit(digit: Column, i: Column) -> Column:
            offset = F.conv(
                F.sha2(F.concat_ws("|", seed, i), 256).substr(1, 15), 16, 10
            ).cast("long")
            return F.when(
                i % 2 == parity, F.pmod(digit + self._sign * offset, radices[i])
            ).otherwise(digit)

        return F.transform(state, shift_digit)


def _join_with_commas(numbers: Column) -> Column:
    return F.array_join(numbers.cast("array<string>"), ",")
