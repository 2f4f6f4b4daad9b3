"""A blocked Bloom filter that is built and probed with built-in SQL functions only."""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    collect_list,
    expr,
    flatten,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from tallyfit.sources.scratch import materialize

# A block is one cache line of eight 64-bit words, and a key sets one bit in each word.
_BLOCK_WORDS = 8
_BLOCK_BYTES = 64
_BYTES_PER_KEY = 2


@dataclass(frozen=True)
class BlockedBloomFilter:
    """Membership filter with no false negatives and a false positive rate of about 0.1%."""

    words: DataFrame
    blocks: int

    @classmethod
    def build(
        cls, df: DataFrame, key: Column, num_rows: int, max_bytes: int
    ) -> "BlockedBloomFilter":
        """Build a filter sized for ``num_rows`` keys and capped at ``max_bytes``.

        The false positive rate increases once the cap is reached.
        """
        num_blocks = max(
            1, math.ceil(min(num_rows * _BYTES_PER_KEY, max_bytes) / _BLOCK_BYTES)
        )
        populated_blocks = df.groupBy(_block(key, num_blocks).alias("id")).agg(
            array(
                *(bit_or(_bit_mask(key, word)) for word in range(_BLOCK_WORDS))
            ).alias("block")
        )
        block = coalesce("block", expr(f"array_repeat(0L, {_BLOCK_WORDS})")).alias(
            "block"
        )
        sorted_blocks = sort_array(collect_list(struct("id", block)))
        all_blocks = df.sparkSession.range(num_blocks).join(
            populated_blocks, "id", "left"
        )
        return cls(
            materialize(
                all_blocks.agg(flatten(sorted_blocks["block"]).alias("words"))
            ).frame,
            num_blocks,
        )

    def might_contain(self, key: Column) -> Column:
        """Return false only if the key is definitely absent."""
        block_offset = _block(key, self.blocks) * _BLOCK_WORDS
        bit_checks = (
            get(self.words.scalar(), block_offset + word).bitwiseAND(
                _bit_mask(key, word)
            )
            != 0
            for word in range(_BLOCK_WORDS)
        )
        return reduce(and_, bit_checks)


def _block(key: Column, num_blocks: int) -> Column:
    return pmod(F.hash(key), lit(num_blocks))


def _bit_mask(key: Column, word: int) -> Column:
    position = shiftrightunsigned(xxhash64(key), 6 * word).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), position)
