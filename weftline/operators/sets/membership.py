"""A blocked Bloom filter over whole sets, stored as a table so that it scales with the collection.

All bits for a set fall in one 64-bit word (Putze, Sanders and Singler, 2007), so a membership test is a
single equi-join on the word index.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, lit, pmod, size, when, xxhash64

from weftline.functions.arrays import as_set
from weftline.plans.joins import lookup
from weftline.plans.snapshots import Snapshot, snapshot

# These settings give a false positive rate of about 0.2%.
_SETS_PER_WORD = 3
_BITS_PER_SET = 7


@dataclass(frozen=True)
class SetFilter:
    """A Bloom filter of length ``n_words`` that stores only its non-zero ``words`` (``word_no, bits``)."""

    words: Snapshot
    n_words: int

    @classmethod
    def build(cls, collection: DataFrame) -> "SetFilter":
        """Build a filter from the non-empty sets in the ``tokens`` column."""
        n_words = collection.count() // _SETS_PER_WORD + 1
        words = (
            _with_bit_positions(collection, n_words)
            .groupBy("word_no")
            .agg(bit_or("mask").alias("bits"))
        )
        return cls(
            snapshot(words.where("bits IS NOT NULL").sortWithinPartitions("word_no")),
            n_words,
        )

    def test(self, records: DataFrame) -> DataFrame:
        """Add ``maybe_known``, which is true for every set in the filter and for rare false positives."""
        probed = lookup(
            _with_bit_positions(records, self.n_words), self.words, "word_no", "left"
        )
        return probed.select(
            *records.columns, expr("coalesce(bits & mask = mask, false) AS maybe_known")
        )


def _with_bit_positions(records: DataFrame, n_words: int) -> DataFrame:
    """Add each set's ``word_no`` and its bit ``mask`` within that word. The mask is null for an empty set."""
    hashed = records.withColumn("_set", as_set("tokens")).withColumn(
        "_hash", xxhash64(lit(1), "_set")
    )
    mask = " | ".join(
        f"shiftleft(1L, int((_hash >> {6 * bit}) & 63))" for bit in range(_BITS_PER_SET)
    )
    return hashed.select(
        *records.columns,
        pmod(xxhash64("_set"), lit(n_words)).alias("word_no"),
        when(size("_set") > 0, expr(mask)).alias("mask"),
    )
