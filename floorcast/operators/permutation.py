"""A keyed pseudo-random permutation that is computed per row, without a sort.

Implements the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Unlike a Feistel network, it
supports any domain size directly, so no cycle walking is needed.
"""

from __future__ import annotations

import random

from floorcast.functions.sql import array_of

# Each round leaves a position unchanged with probability 1/2, so one round per bit is needed just
# to move every position. The remaining rounds provide mixing.
_ROUNDS_PER_BIT = 3
_EXTRA_ROUNDS = 12


def permuted(position_expr: str, size: int, key: str) -> str:
    """Build a SQL expression that permutes positions 0 to `size` - 1, seeded by `key`.

    Each round pairs every position with its reflection about a random pivot, and a hash of the
    pair decides whether they swap. Both positions get the same hash, so each round is a bijection.
    """
    rng = random.Random(key)
    rounds_expr = array_of(
        f"struct({rng.randrange(size)}L AS pivot, {rng.getrandbits(63)}L AS salt)"
        for _ in range(_ROUNDS_PER_BIT * size.bit_length() + _EXTRA_ROUNDS)
    )
    partner_expr = f"pmod(round_.pivot - at_, {size}L)"
    swap_expr = f"if(xxhash64(round_.salt, greatest(at_, {partner_expr})) < 0, {partner_expr}, at_)"
    return f"aggregate({rounds_expr}, bigint({position_expr}), (at_, round_) -> {swap_expr})"
