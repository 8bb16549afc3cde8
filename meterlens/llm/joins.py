"""Skew-resistant joins for data in which one key accounts for a large share of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    floor,
    getbit,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from meterlens.llm.frames import temp_column_name

# One salt per bit of a long. Spark's skew handling can split each salted partition further.
_NUM_SALTS = 64
# Size of the `prefilter_by_bitmap` bitmap in longs, which bounds the broadcast regardless of the number of keys.
_BITMAP_LONGS = 1 << 18


def _salt(salt_by: Column | str) -> Column:
    return pmod(xxhash64(salt_by), lit(_NUM_SALTS)).cast("int")


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)


def collect_salt_bitmap(salt_by: Column | str) -> Column:
    """Aggregate the salts that `salted_join` assigns to a group's rows into a bitmap."""
    return bit_or(_bit_mask(_salt(salt_by))).alias("salts")


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` with `groups`, which has one row per key and a `collect_salt_bitmap` column.

    The rows of each key are salted by `salt_by`, and the group row is replicated only to the salts
    in use, so small groups need no extra copies.
    """
    salted_groups = (
        groups.withColumn("salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1))))
        .where(getbit("salts", "salt") == 1)
        .drop("salts")
    )
    return (
        df.withColumn("salt", _salt(salt_by))
        .join(salted_groups, [key, "salt"], how)
        .drop("salt")
    )


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: Column | str, *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without shuffling a whole group into one task."""
    groups = df.groupBy(key).agg(*aggregates, collect_salt_bitmap(salt_by))
    return salted_join(df, groups, key, salt_by)


def replicate_to_tiles(
    df: DataFrame, height: Column, width: Column, left: Column, right: Column
) -> DataFrame:
    """Replicate a group's rows across a grid of `tile`s, so that each left/right pair shares exactly one tile.

    A hash of `item` assigns a left row to one of `height` grid rows, and a right row to one of
    `width` grid columns. The new `left` and `right` columns flag which sides each replica is on.
    """
    item_hash = xxhash64("item")
    grid_row = when(left, pmod(item_hash, height))
    grid_col = when(right, pmod(item_hash, width))
    no_tiles = array().cast("array<long>")
    row_tiles = when(
        left, sequence(grid_row * width, (grid_row + 1) * width - 1)
    ).otherwise(no_tiles)
    col_tiles = when(right, sequence(grid_col, height * width - 1, width)).otherwise(
        no_tiles
    )
    tile = col("tile")
    return df.withColumn(
        "tile", explode(array_union(row_tiles, col_tiles))
    ).withColumns(
        {
            "left": floor(tile / width).eqNullSafe(grid_row),
            "right": (tile % width).eqNullSafe(grid_col),
        }
    )


def prefilter_by_bitmap(df: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose integer key is not in `lookup_keys`, with no false negatives and no shuffle of `df`.

    The lookup keys are hashed into a fixed-size bitmap. An exact join must follow to remove false positives,
    but shuffles little data; with very many keys the bitmap saturates and that join does all the filtering.
    """
    slot_col = temp_column_name()
    bits_col = temp_column_name()
    key_hash = xxhash64(col(key).cast("long"))
    slot_index = shiftrightunsigned(key_hash, 6).bitwiseAND(_BITMAP_LONGS - 1)
    bit_index = key_hash.bitwiseAND(63).cast("int")
    bitmap = lookup_keys.groupBy(slot_index.alias(slot_col)).agg(
        bit_or(_bit_mask(bit_index)).alias(bits_col)
    )
    return df.join(
        broadcast(bitmap),
        (slot_index == col(slot_col)) & (getbit(bits_col, bit_index) == 1),
        "left_semi",
    )


def filter_by_keys(df: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Semi-join a wide DataFrame with a small set of keys, prefiltering to reduce the shuffle."""
    return prefilter_by_bitmap(df, lookup_keys, key).join(
        lookup_keys.select(key), key, "left_semi"
    )
