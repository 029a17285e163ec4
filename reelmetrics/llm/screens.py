"""Map-side join prefiltering, to avoid shuffling documents that cannot match."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from reelmetrics.sources.scratch import materialize

# Bitmap size in 64-bit words. This bounds the broadcast regardless of the number of keys.
_BITMAP_WORDS = 2**22


@dataclass(frozen=True)
class Screen:
    """A single-hash Bloom filter: no false negatives, but more false positives as it fills."""

    bitmap: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: Column | str) -> "Screen":
        """Build the filter by setting the bit for each row's key."""
        grouped_by_word = df.select(*_bitmap_position(key)).groupBy("word")
        return cls(materialize(grouped_by_word.agg(bit_or("bit").alias("bits"))))

    def mark(self, df: DataFrame, key: Column | str) -> DataFrame:
        """Add a ``passes`` column flagging keys that may be in the filter, without a shuffle."""
        joined_df = df.select("*", *_bitmap_position(key)).join(
            broadcast(self.bitmap), "word", "left"
        )
        might_contain = zeroifnull("bits").bitwiseAND(col("bit")) != 0
        return joined_df.select(*df.columns, might_contain.alias("passes"))


def _bitmap_position(key: Column | str) -> list[Column]:
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 6), _BITMAP_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
    return [word_index.alias("word"), bit_mask.alias("bit")]
