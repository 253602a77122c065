"""Token-hash bitmap filters that prune most dissimilar pairs inside a join, before any shuffle.

A bit that is set in only one of two bitmaps implies at least one token that the sets do not share (Sandes,
Teodoro and Melo, 2020).
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from weftline.operators.sets.catalog import SetCatalog

_BITS_PER_TOKEN = 6
_MAX_WORDS = 8


class Bitmaps:
    """Bitmaps sized for a catalog's mean set size, stored as one column per 64-bit word."""

    def __init__(self, catalog: SetCatalog):
        n_bits = int(catalog.mean_size * _BITS_PER_TOKEN)
        self.columns = [
            f"bits{word}" for word in range(min(_MAX_WORDS, n_bits // 64 + 1))
        ]

    def aggregates(self) -> dict[str, Column]:
        """Return an aggregate expression for each bitmap column over the ``hash`` of a set's tokens."""
        return {
            name: expr(f"bit_or({self._bit(word)})")
            for word, name in enumerate(self.columns)
        }

    def of(self, hashes: str) -> list[Column]:
        """Build the bitmap columns from an array of a set's token hashes."""
        return [
            expr(
                f"aggregate({hashes}, 0L, (bits, hash) -> bits | {self._bit(word)}) AS {name}"
            )
            for word, name in enumerate(self.columns)
        ]

    def unshared(self, prefix: str, other_prefix: str) -> Column:
        """Return a lower bound on how many tokens of one set are missing from the other, given their column prefixes."""
        return expr(
            " + ".join(
                f"bit_count({prefix}_{name} & ~{other_prefix}_{name})"
                for name in self.columns
            )
        )

    def _bit(self, word: int) -> str:
        return f"if(pmod(hash >> 6, {len(self.columns)}) = {word}, shiftleft(1L, int(hash & 63)), 0L)"
