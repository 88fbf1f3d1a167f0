"""Bloom filter pre-filtering for joins, to avoid shuffling texts that cannot match."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.columns import unique_column_name

_MAX_WORDS = 1 << 21


class BloomSplit(NamedTuple):
    """Rows that may match a key (``maybe``) and rows that definitely do not (``never``)."""

    maybe: DataFrame
    never: DataFrame


def split_by_bloom_filter(rows: DataFrame, key: Column, keys: DataFrame) -> BloomSplit:
    """Split rows by whether ``key`` may be in ``keys``, which must have one column of its type.

    The filter has one hash function and 2^27 bits. Only its non-zero 64-bit words are broadcast,
    which is at most two million rows. With more keys than bits the false positive rate is high, but
    there are no false negatives.
    """
    word_col = unique_column_name("word", rows)
    bits_col = unique_column_name("bits", rows)
    [key_hash] = (F.xxhash64(keys[name]) for name in keys.columns)

    def word_index(hashed: Column) -> Column:
        return F.pmod(F.shiftright(hashed, 6), F.lit(_MAX_WORDS))

    def bit_mask(hashed: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(hashed, F.lit(64))
        )

    bitset = keys.groupBy(word_index(key_hash).alias(word_col)).agg(
        F.bit_or(bit_mask(key_hash)).alias(bits_col)
    )
    probed = rows.join(
        F.broadcast(bitset), word_index(F.xxhash64(key)) == F.col(word_col), "left"
    )
    bit_is_set = (
        F.coalesce(F.col(bits_col), F.lit(0)).bitwiseAND(bit_mask(F.xxhash64(key))) != 0
    )
    may_match = key.isNotNull() & bit_is_set
    return BloomSplit(
        probed.filter(may_match).drop(word_col, bits_col),
        probed.filter(~may_match).drop(word_col, bits_col),
    )
