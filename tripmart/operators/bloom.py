"""A Bloom filter stored as a table, so it can scale beyond a single machine.

This is a split-block filter: a 64-bit fingerprint selects one block (a row of four words) and sets two
bits in each word. Building the filter is an aggregation, and probing it is a join on the block number.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources.journal import Journal

_WORDS_PER_BLOCK = 4
# One 40-byte block per 16 members costs 2.5 bytes per member, for a false positive rate of about 0.15%.
_MEMBERS_PER_BLOCK = 16


def _build_mask_sql(fingerprint_col: str, word: int) -> str:
    bits = (
        f"int(shiftright(xxhash64({fingerprint_col}), {shift}) & 63)"
        for shift in (12 * word, 12 * word + 6)
    )
    return "(" + " | ".join(f"shiftleft(1L, {bit})" for bit in bits) + ")"


@dataclass(frozen=True)
class BloomTable:
    """A persisted Bloom filter over a set of fingerprints. It has no false negatives."""

    spark: SparkSession
    path: str

    def build(self, df: DataFrame, fingerprint_col: str, capacity: int) -> None:
        """Build the filter from at most ``capacity`` distinct fingerprints, overwriting any existing filter."""
        num_blocks = capacity // _MEMBERS_PER_BLOCK + 1
        words = (
            F.expr(f"bit_or({_build_mask_sql(fingerprint_col, word)}) AS _word{word}")
            for word in range(_WORDS_PER_BLOCK)
        )
        blocks_df = df.groupBy(
            F.expr(f"pmod({fingerprint_col}, {num_blocks}L) AS _block")
        ).agg(*words)
        self._journal.write({})
        blocks_df.write.mode("overwrite").parquet(f"{self.path}/blocks")
        self._journal.write({"blocks": num_blocks})

    def probe(self, df: DataFrame, fingerprint_col: str, output_col: str) -> DataFrame:
        """Add the boolean ``output_col``, which is false where the fingerprint is definitely not in the set."""
        num_blocks = self._journal.read().get("blocks")
        if num_blocks is None:
            raise FileNotFoundError(f"{self.path} holds no finished summary")
        blocks_df = self.spark.read.parquet(f"{self.path}/blocks")
        all_bits_set = " AND ".join(
            f"({_build_mask_sql(fingerprint_col, word)} & ~_word{word}) = 0"
            for word in range(_WORDS_PER_BLOCK)
        )
        return (
            df.withColumn("_block", F.expr(f"pmod({fingerprint_col}, {num_blocks}L)"))
            .join(blocks_df, "_block", "left")
            .select(*df.columns, F.expr(f"({all_bits_set}) IS TRUE").alias(output_col))
        )

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.path}/_journal")
