"""Bloom filter joins, for a large stored table in which few rows match the join keys.

A key set too large to broadcast is encoded as a split-block Bloom filter (Putze et al.,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007): a key hashes to one block and sets one bit
in each of its eight words. A row with any of its bits unset cannot match and is not shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, least, lit, pmod

from staffmart.functions.rows import row_hash
from staffmart.operators.joins import fits_in_broadcast, null_safe_join, salted_join
from staffmart.runtime import pin

_BLOOM_WORD_COLUMNS = tuple(f"_word_{i}" for i in range(8))
_KEYS_PER_BLOCK = 32
# Caps the broadcast bit array at 32 MiB. The false positive rate is then about 1 in 1,000 with
# 16 million keys and 1 in 7 with 50 million. The join itself rejects false positives.
_MOST_BLOCKS = 2**19


def bloom_filter_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like ``lookup_join``, shuffling only the rows of ``df`` that may have a match.

    The join keys must have the same types on both sides. Both sides are read more than once.
    """
    if df.select(*keys).dtypes != table.select(*keys).dtypes:
        raise ValueError("keys of different types do not hash alike")
    if fits_in_broadcast(table):
        return null_safe_join(df, broadcast(table), keys, how)
    candidates, unmatched = _split_by_bloom_filter(df, table, keys)
    joined = salted_join(candidates, table, keys, how)
    if how in ("left", "left_anti"):
        return joined.unionByName(unmatched, allowMissingColumns=True)
    return joined


def _split_by_bloom_filter(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``table`` and rows whose key definitely is not."""
    num_blocks = min(table.count() // _KEYS_PER_BLOCK + 1, _MOST_BLOCKS)
    hash_columns = {
        "_block": pmod(row_hash(keys, seed=1), lit(num_blocks)),
        "_bits": row_hash(keys),
    }
    masks = {word: _bit_mask(i) for i, word in enumerate(_BLOOM_WORD_COLUMNS)}
    bloom_filter = pin(
        table.withColumns(hash_columns)
        .groupBy("_block")
        .agg(*(bit_or(mask).alias(word) for word, mask in masks.items()))
    )
    probed = df.withColumns(hash_columns).join(
        broadcast(bloom_filter), "_block", "left"
    )
    all_bits_set = least(
        *(col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    might_match = all_bits_set.eqNullSafe(True)
    return probed.filter(might_match).select(*df.columns), probed.filter(
        ~might_match
    ).select(*df.columns)


def _bit_mask(word_index: int) -> Column:
    """Return the mask for the bit a key sets in a word, selected by six bits of its hash."""
    return expr(f"shiftleft(1L, int(shiftright(_bits, {6 * word_index}) & 63))")
