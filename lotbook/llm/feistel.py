"""A keyed Feistel permutation of mixed-radix numbers, as a Spark column expression."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


@dataclass(frozen=True)
class FeistelCipher:
    """A family of permutations derived from a secret ``key``. Set ``inverse`` to apply their inverses.

    A number is split into two halves: the digits at even and at odd positions. Rounds alternate between
    them, shifting each digit of one half, modulo its radix, by a keyed SHA-256 of the other half. The domain
    size is therefore exactly the product of the radices, so no cycle walking is needed.
    """

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, domain: str, digits: Column, radices: Column) -> Column:
        """Apply the permutation for ``domain`` to an array of digits, each of which must be less than its radix."""
        domain_key = F.lit(hashlib.sha256(f"{domain}:{self.key}".encode()).hexdigest())
        rounds, sign = (
            (range(NUM_ROUNDS)[::-1], -1) if self.inverse else (range(NUM_ROUNDS), 1)
        )

        def compute_shift(
            round_idx: Column, position: Column, fixed_half: Column
        ) -> Column:
            digest = F.sha2(
                F.concat_ws(":", domain_key, round_idx, position, fixed_half), 256
            )
            return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long") * sign

        def apply_round(radices: Column, state: Column, round_idx: Column) -> Column:
            def update_digit(
                fixed_half: Column, digit: Column, position: Column
            ) -> Column:
                shifted = F.pmod(
                    digit + compute_shift(round_idx, position, fixed_half),
                    radices[position],
                )
                return F.when((position + round_idx) % 2 == 0, shifted).otherwise(digit)

            fixed_digits = F.filter(
                state, lambda _, position: (position + round_idx) % 2 == 1
            ).cast("array<string>")
            return let(
                F.array_join(fixed_digits, ","),
                lambda half: F.transform(state, lambda x, i: update_digit(half, x, i)),
            )

        def apply_all_rounds(radices: Column) -> Column:
            initial_state = digits.cast("array<long>")
            return F.aggregate(
                F.lit(list(rounds)),
                initial_state,
                lambda state, round_idx: apply_round(radices, state, round_idx),
            )

        return let(radices, apply_all_rounds)
