"""A Bloom filter of incident ids stored as a table, so it never has to fit on one machine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# An id sets six bits of one 64-bit word. The false positive rate is about 0.4% at four ids per word and 1.3% at six.
_BITS_PER_ID = 6
_IDS_PER_WORD, _MOST_IDS_PER_WORD = 4, 6
_SPARE_WORDS = 1024


@dataclass(frozen=True)
class IdFilter:
    """``words`` has the columns ``word`` and ``bits``; ``size`` counts the words and ``ids`` the inserted ids."""

    words: DataFrame
    size: int
    ids: int

    @classmethod
    def of(cls, existing_df: DataFrame) -> IdFilter:
        """Build a filter from the existing ids, with capacity for 50% more."""
        num_ids = existing_df.count()
        num_words = num_ids // _IDS_PER_WORD + _SPARE_WORDS
        return cls(
            _merge_bitmasks(_hash_ids_to_bitmasks(existing_df, num_words)),
            num_words,
            num_ids,
        )

    @classmethod
    def from_table(cls, table_df: DataFrame) -> IdFilter:
        """Restore a filter from the output of :meth:`to_table`."""
        num_words, num_ids = table_df.select("size", "ids").first() or (_SPARE_WORDS, 0)
        return cls(table_df.select("word", "bits"), num_words, num_ids)

    def to_table(self) -> DataFrame:
        """Serialize the filter to rows. The two constant columns take almost no space in Parquet."""
        return self.words.sortWithinPartitions("word").selectExpr(
            "*", f"{self.size}L AS size", f"{self.ids}L AS ids"
        )

    @property
    def overfull(self) -> bool:
        """Whether the filter has exceeded its capacity and should be rebuilt."""
        return self.ids > _MOST_IDS_PER_WORD * self.size

    def including(self, batch_df: DataFrame) -> IdFilter:
        """Return a new filter that also contains the ids in ``batch_df``."""
        bitmasks_df = _hash_ids_to_bitmasks(batch_df, self.size).select("word", "bits")
        return IdFilter(
            _merge_bitmasks(self.words.union(bitmasks_df)),
            self.size,
            self.ids + batch_df.count(),
        )

    def screen(self, records_df: DataFrame) -> DataFrame:
        """Flag each distinct id in ``records_df`` with ``maybe_stored``, which has no false negatives."""
        bitmasks_df = _hash_ids_to_bitmasks(
            records_df.select("incident_id").distinct(), self.size
        )
        joined_df = bitmasks_df.join(
            self.words.withColumnRenamed("bits", "stored_bits"), "word", "left"
        )
        return joined_df.selectExpr(
            "incident_id", "coalesce(stored_bits, 0) & bits = bits AS maybe_stored"
        )


def _hash_ids_to_bitmasks(df: DataFrame, num_words: int) -> DataFrame:
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(draw, {6 * i}) & 63))"
        for i in range(_BITS_PER_ID)
    )
    return (
        df.filter("incident_id IS NOT NULL")
        .selectExpr("incident_id", "xxhash64(incident_id, 'bits') AS draw")
        .selectExpr(
            "incident_id",
            f"pmod(xxhash64(incident_id), {num_words}) AS word",
            f"{bitmask_expr} AS bits",
        )
    )


def _merge_bitmasks(bitmasks_df: DataFrame) -> DataFrame:
    return bitmasks_df.groupBy("word").agg(expr("bit_or(bits) AS bits"))
