"""A blocked Bloom filter in built-in functions.

A key sets one bit in each of the eight words of a single block, so testing it takes one lookup (Putze, Sanders and
Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). The blocks are the rows of a broadcast table.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from sluicework.storage import make_unique_name

BITS_PER_KEY = 16
MAX_BLOCKS = 1 << 20

_WORDS_PER_BLOCK = 8


class BlockedBloomFilter:
    """A filter of the ``key_count`` rows of ``keys``. Beyond ``max_blocks`` it lets more pass, rather than grow."""

    def __init__(self, keys: DataFrame, key_count: int, max_blocks: int = MAX_BLOCKS):
        self._block_count = min(
            max_blocks,
            math.ceil((key_count + 1) * BITS_PER_KEY / (64 * _WORDS_PER_BLOCK)),
        )
        self._block, *self._words = (
            make_unique_name("bloom") for _ in range(1 + _WORDS_PER_BLOCK)
        )
        masks = (
            call_function("shiftleft", lit(1).cast("bigint"), bit)
            for bit in _get_bit_positions(keys.columns)
        )
        words = (
            bit_or(mask).alias(word)
            for mask, word in zip(masks, self._words, strict=True)
        )
        self._blocks = keys.groupBy(
            self._block_of(keys.columns).alias(self._block)
        ).agg(*words)

    def possible_hits(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Every row whose ``key`` columns equal a key of the filter, and about one in a thousand of the others."""
        return self._probe(rows, key, "left_semi")

    def sure_misses(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """The rows that :meth:`possible_hits` leaves out."""
        return self._probe(rows, key, "left_anti")

    def _probe(self, rows: DataFrame, key: Sequence[str], how: str) -> DataFrame:
        bits_set = [
            bit_get(word, bit) == 1
            for word, bit in zip(self._words, _get_bit_positions(key), strict=True)
        ]
        return rows.join(
            broadcast(self._blocks),
            [self._block_of(key) == col(self._block), *bits_set],
            how,
        )

    def _block_of(self, key: Sequence[str]) -> Column:
        return pmod(F.hash(*key), lit(self._block_count))


def _get_bit_positions(key: Sequence[str]) -> list[Column]:
    return [
        shiftright(xxhash64(*key), 6 * word).bitwiseAND(63).cast("int")
        for word in range(_WORDS_PER_BLOCK)
    ]
