"""Find connected components among items that share hash buckets, without enumerating all pairs.

A bucket of near-duplicates may hold a third of all items. The first pass therefore compares each
member only with its bucket's hub (the minimum item), which connects near-duplicates at linear cost.
Only pairs still in different components can change the result, and a second pass compares all of
those. Both passes process tiles of bounded size and emit only edges. The resulting components are
the same as those from an all-pairs comparison within every bucket.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    max_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from meterlens.llm.components import connected_components
from meterlens.llm.frames import Scratch
from meterlens.llm.joins import (
    replicate_to_tiles,
    prefilter_by_bitmap,
    filter_by_keys,
    salted_join,
    collect_salt_bitmap,
)

_MAX_RANK = (1 << 63) - 1
# Limits row size. A pair that shares none of the listed buckets only incurs redundant comparisons.
_MAX_LISTED_BUCKETS = 8


def find_linked_components(
    items: DataFrame,
    load_contents: Callable[[DataFrame], DataFrame],
    find_edges: Callable[[DataFrame], DataFrame],
    scratch: Scratch,
    one_table: bool = False,
    list_earlier: bool = False,
) -> DataFrame:
    """Return `(item, component)` for each item linked to another, where `component` is the minimum reachable item.

    `items` has the columns `item` (a unique long), `sketch`, `buckets` (its key in each hash table,
    or null) and `load`, the fraction of one side of a tile that the item occupies. With `one_table`,
    equal keys share a bucket regardless of their position in `buckets`.

    `load_contents` maps a subset of `items` to `(item, content)`. It is called once, for the items that
    share a bucket.

    `find_edges` receives rows `(bucket, tile, left, right, rank, node, sketch, content)`. Within a bucket
    and tile, it compares each `left` row with each `right` row of greater `rank`, and returns edges
    `(a, b)` that connect the nodes of similar rows. With `list_earlier`, the rows also have an `earlier`
    array. Two rows whose arrays overlap are compared in another bucket and can be skipped in this one.
    """
    # Binary fractions sum exactly in any order, so the tile layout is deterministic across task retries.
    load = (ceil(col("load") * 2**16) / 2**16).alias("load")
    keyed = items.select(
        "item", load, posexplode("buckets").alias("table", "key")
    ).where("key IS NOT NULL")
    bucket = col("key") if one_table else xxhash64("table", "key")
    bucketed = keyed.select("item", "load", bucket.alias("bucket"))
    bucket_aggs = (
        F.min("item").alias("hub"),
        count("*").alias("size"),
        ceil(F.sum("load")).alias("parts"),
    )
    shared = scratch.table(
        bucketed.groupBy("bucket")
        .agg(*bucket_aggs, collect_salt_bitmap("item"))
        .where("size > 1")
    )
    members = scratch.table(
        salted_join(
            prefilter_by_bitmap(bucketed, shared, "bucket"), shared, "bucket", "item"
        )
    )
    candidates = scratch.table(filter_by_keys(items.drop("buckets"), members, "item"))
    details = scratch.table(
        load_contents(candidates).join(candidates.select("item", "sketch"), "item")
    )

    hub_tiles = _build_hub_tiles(members).withColumn("node", col("item"))
    if list_earlier:
        hub_tiles = hub_tiles.withColumn("earlier", array().cast("array<long>"))
    components = connected_components(
        find_edges(hub_tiles.join(details, "item")), scratch
    )
    nodes = candidates.join(components, "item", "left").select(
        "item", coalesce("component", "item").alias("node")
    )
    non_hub_members = (
        members.where("item != hub AND size > 2")
        .select("bucket", "item", "load")
        .join(nodes, "item")
    )
    tiles = scratch.table(_build_cross_group_tiles(non_hub_members))
    enriched_tiles = (
        _with_earlier_buckets(tiles, details)
        if list_earlier
        else tiles.join(details, "item")
    )
    new_edges = scratch.table(find_edges(enriched_tiles).distinct())
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.toDF("a", "b").union(new_edges), scratch)
    )


def _with_earlier_buckets(tiles: DataFrame, details: DataFrame) -> DataFrame:
    """Join item details and add `earlier`, the item's smallest bucket hashes below the current bucket's hash."""
    bucket_hash = xxhash64("bucket")
    smallest_hashes = F.slice(
        sort_array(collect_set(bucket_hash)), 1, _MAX_LISTED_BUCKETS
    ).alias("earlier")
    with_hashes = details.join(
        tiles.repartition("item").groupBy("item").agg(smallest_hashes), "item"
    )
    return tiles.join(with_hashes, "item").withColumn(
        "earlier", F.filter("earlier", lambda other: other < bucket_hash)
    )


def _build_hub_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each item with the hub (minimum item) of each of its buckets, once per distinct hub."""
    by_hub = members.where("item != hub").groupBy("item", col("hub").alias("bucket"))
    spokes = by_hub.agg(F.max("parts").alias("parts"))
    spoke = struct("item", lit(0).alias("rank"))
    hub = struct(col("bucket").alias("item"), lit(1).alias("rank"))
    endpoints = spokes.select(
        "bucket",
        pmod(xxhash64("item"), "parts").alias("tile"),
        inline(array(spoke, hub)),
    )
    return endpoints.distinct().withColumns(
        {"left": col("rank") == 0, "right": col("rank") == 1}
    )


def _build_cross_group_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in each bucket that belong to different components (`node`).

    Each such pair has an item outside the bucket's largest component, so only those items are
    compared with the whole bucket. Pairs within the largest component are skipped.
    """
    buckets = (
        members.groupBy("bucket", "node")
        .agg(F.sum("load").alias("load"), collect_salt_bitmap("item"))
        .groupBy("bucket")
        .agg(
            count("*").alias("nodes"),
            F.sum("load").alias("total"),
            F.max("load").alias("largest"),
            max_by("node", struct("load", "node")).alias("inside"),
            bit_or("salts").alias("salts"),
        )
        .where("nodes > 1")
    )
    joined = salted_join(members, buckets, "bucket", "item")
    outside_largest = col("node") != col("inside")
    tiles = replicate_to_tiles(
        joined,
        ceil(expr("total - largest")),
        ceil("total"),
        left=outside_largest,
        right=lit(True),
    )
    rank = when(outside_largest, col("node")).otherwise(_MAX_RANK).alias("rank")
    return tiles.select("bucket", "tile", "left", "right", rank, "node", "item")
