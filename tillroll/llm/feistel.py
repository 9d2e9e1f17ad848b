"""A keyed permutation of mixed-radix digit strings, implemented as a Spark expression.

Uses an alternating Feistel network with digit-wise modular addition, as in FFX (Bellare, Rogaway
and Spies 2010). Every digit stays below its radix, so no cycle walking is needed.
"""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    substring,
    transform,
    when,
)

from tillroll.llm.documents import let

N_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A format-preserving cipher with a secret ``key``. Set ``inverse`` to decrypt."""

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, digits: Column, radices: Column, tweak: Column) -> Column:
        """Apply the keyed permutation to an array of ``digits``, each below its radix in ``radices``.

        The even and odd positions form the two Feistel halves. Each combination of ``tweak`` and
        ``radices`` selects its own permutation.
        """
        key_digest = lit(hashlib.sha256(self.key.encode()).hexdigest())
        rounds = lit(sorted(range(N_ROUNDS), reverse=self.inverse))

        def apply_rounds(radices: Column) -> Column:
            key_material = concat_ws("|", key_digest, _join_with_commas(radices), tweak)
            initial_state = digits.cast("array<bigint>")
            return let(
                sha2(key_material, 256),
                lambda subkey: aggregate(
                    rounds,
                    initial_state,
                    lambda state, n: self._mix(state, radices, subkey, n),
                ),
            )

        return let(radices, apply_rounds)

    def _mix(
        self, digits: Column, radices: Column, subkey: Column, round_number: Column
    ) -> Column:
        """Apply one Feistel round: add a keyed hash of one half to the other, or subtract it if ``inverse``."""
        source_half = F.filter(digits, lambda _, index: index % 2 != round_number % 2)
        sign = -1 if self.inverse else 1

        def mix_digit(seed: Column, digit: Column, index: Column) -> Column:
            offset = conv(
                substring(sha2(concat_ws("|", seed, index), 256), 1, 15), 16, 10
            ).cast("bigint")
            return when(
                index % 2 == round_number % 2,
                pmod(digit + sign * offset, radices[index]),
            ).otherwise(digit)

        return let(
            concat_ws("|", subkey, round_number, _join_with_commas(source_half)),
            lambda seed: transform(
                digits, lambda digit, index: mix_digit(seed, digit, index)
            ),
        )


def _join_with_commas(numbers: Column) -> Column:
    return array_join(numbers.cast("array<string>"), ",")
