"""A blocked Bloom filter in Spark SQL, for map-side filtering before an exact join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BYTES = 32 * 1024**2
# A block is one cache line of eight 64-bit words, and a key sets one bit in each.
_BLOCK_WORDS = 8
_KEYS_PER_BLOCK = 32


class BlockedBloomFilter:
    """A Bloom filter on column ``key`` of the materialized table ``members``, one row per block.

    At 16 bits per key, the false positive rate is about 0.1%. The size is capped at ``max_bytes``
    so the filter can be broadcast. Hitting the cap raises the false positive rate but never causes
    false negatives. Null is treated as a regular key.
    """

    def __init__(self, members: DataFrame, key: str, max_bytes: int = FILTER_BYTES):
        target_blocks = members.count() // _KEYS_PER_BLOCK + 1
        num_blocks = max(min(target_blocks, max_bytes // (8 * _BLOCK_WORDS)), 1)
        self._address = {"block": F.pmod(F.xxhash64(key), F.lit(num_blocks))}
        self._address["bits"] = F.xxhash64(F.lit(1), key)
        self._masks = {
            f"word{i}": F.expr(
                f"shiftleft(1L, CAST(shiftright(bits, {6 * i}) & 63 AS INT))"
            )
            for i in range(_BLOCK_WORDS)
        }
        words = [F.bit_or(mask).alias(word) for word, mask in self._masks.items()]
        self._blocks = members.withColumns(self._address).groupBy("block").agg(*words)

    def probe(self, df: DataFrame) -> DataFrame:
        """Add a ``possible`` column that is false only if the row's key is definitely absent."""
        might_contain = F.col("word0").isNotNull()
        for word, mask in self._masks.items():
            might_contain &= F.col(word).bitwiseAND(mask) != 0
        joined = df.withColumns(self._address).join(
            F.broadcast(self._blocks), "block", "left"
        )
        return joined.select(*df.columns, might_contain.alias("possible"))

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return self.probe(df).filter("possible").drop("possible")

    def cleared(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely absent, the complement of ``passing``."""
        return self.probe(df).filter("NOT possible").drop("possible")
