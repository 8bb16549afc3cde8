"""Find near-duplicate embeddings within the cells of a spherical k-means clustering (Abbas et al., 2023).

Identical vectors are deduplicated first. Each distinct vector is indexed in its nearest cell and also
probes the next nearest ones, so that pairs across cell boundaries are found. Each cell is split into
tiles of bounded size, and each tile is one matrix product. A tile emits each vector's link count and
just enough edges to preserve connectivity, so a large cluster of near-duplicates is never emitted as all its pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    first,
    forall,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from meterlens.llm import arrays
from meterlens.llm.components import connected_components, with_component_min
from meterlens.llm.frames import Scratch, add_struct_fields, keep, temp_column_name
from meterlens.llm.joins import replicate_to_tiles, salted_join, collect_salt_bitmap

# Vectors are compared with the centroids in blocks of about this many dot products.
_BLOCK_PRODUCTS = 1 << 21


@dataclass(frozen=True)
class CellIndex:
    """Configuration for assigning vectors to cells.

    The centroids are fitted on a sample of at most `sample_values` scalar values, with at least
    `sample_per_cell` vectors per centroid; every vector is then indexed. More probes improve recall.
    """

    probes: int = 8
    sample_values: int = 1 << 23
    sample_per_cell: int = 16
    iterations: int = 8
    tile_rows: int = 2048


def embedding_duplicates(
    vectors: DataFrame, min_cosine: float = 0.9, index: CellIndex = CellIndex()
) -> DataFrame:
    """Add `n_links`, `component_id` (the connected component's minimum `vec_id`) and `kept` (the row has that id).

    Two rows are linked if one probes the other's cell and their cosine similarity, in double precision, is at
    least `min_cosine`. Null, empty and zero vectors, vectors with a null or non-finite element, and rows with
    a null id are never linked, nor are two vectors of different lengths. Duplicate rows link to each
    other, and rows that share an id are each evaluated on their own vector.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    valid_rows = vectors.where(is_valid).select(
        "vec_id", xxhash64(vector).alias("item"), "embedding"
    )

    with Scratch(vectors.sparkSession, "embeddings") as scratch:
        deduped = valid_rows.groupBy("item").agg(
            F.min("vec_id").alias("id"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
            collect_salt_bitmap("vec_id"),
        )
        deduped = scratch.table(deduped)
        assignments = scratch.table(
            assign_cells(
                deduped.drop("salts", "id"), fit_centroids(deduped, index), index.probes
            )
        )
        links = scratch.table(
            _compare_tiles(_build_tiles(assignments, index.tile_rows), min_cosine)
        )
        components = connected_components(
            links.select("item", "linked_to").toDF("a", "b"), scratch
        )
        link_counts = links.groupBy("item").agg(F.sum("partners").alias("partners"))
        by_vector = with_component_min(deduped, components, "id").join(
            link_counts, "item", "left"
        )
        by_vector = by_vector.selectExpr(
            "item", "salts", "least", "coalesce(partners, 0) + copies - 1 AS n_links"
        )
        by_row = salted_join(
            valid_rows.select("vec_id", "item").distinct(), by_vector, "item", "vec_id"
        )
        results = keep(by_row, "embedding-duplicates")

    result_col = temp_column_name()
    result = col(result_col)
    join_condition = (col("vec_id") == result["vec_id"]) & (
        when(is_valid, xxhash64(vector)) == result["item"]
    )
    component_id = coalesce(result["least"], "vec_id").cast("long")
    fields = struct(
        coalesce(result["n_links"], lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
    joined = vectors.join(
        results.select(struct("*").alias(result_col)), join_condition, "left"
    )
    return add_struct_fields(joined, fields, ["n_links", "component_id", "kept"]).drop(
        result_col
    )


def fit_centroids(distinct_vectors: DataFrame, index: CellIndex) -> np.ndarray:
    """Fit about sqrt(vectors x probes) unit centroids, which balances assignment cost against comparison cost."""
    n_vectors, dim = distinct_vectors.agg(
        count("*"), coalesce(F.max(size("embedding")), lit(1))
    ).first()
    sample_rows = max(1, index.sample_values // dim)
    # The hash is uniform, so this filter keeps about twice the sample size and each task sends few rows to the limit.
    candidates = distinct_vectors.where(
        pmod("item", lit(max(1, n_vectors))) < 2 * sample_rows
    )
    embeddings = (
        candidates.orderBy("item")
        .limit(sample_rows)
        .select("embedding")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    sample = to_unit_vectors(embeddings, dim).astype(np.float32)
    n_cells = max(
        1,
        min(math.isqrt(n_vectors * index.probes), len(sample) // index.sample_per_cell),
    )
    centroids = sample[:n_cells].copy()
    for _ in range(index.iterations if n_vectors else 0):
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest_cells(sample, centroids, 1)[:, 0], sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def assign_cells(vectors: DataFrame, centroids: np.ndarray, probes: int) -> DataFrame:
    """Add `cells`, the indices of each vector's nearest centroids, nearest first."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)

    @arrow_udf("array<int>")
    def find_cells(embeddings: pa.Array) -> pa.Array:
        nearest = nearest_cells(
            to_unit_vectors(embeddings, centroids_bc.value.shape[1]).astype(np.float32),
            centroids_bc.value,
            probes,
        )
        return pa.FixedSizeListArray.from_arrays(
            nearest.ravel(), nearest.shape[1]
        ).cast(pa.list_(pa.int32()))

    return vectors.withColumn("cells", find_cells("embedding"))


def to_unit_vectors(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Convert embeddings to L2-normalised rows in double precision, zero-padded to `dim` columns."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), dim))
    matrix.ravel()[
        arrays.concat_ranges(np.arange(len(lengths)) * dim, lengths)
    ] = embeddings.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def nearest_cells(vectors: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's top `k` centroids, by descending cosine similarity."""
    nearest = np.empty((len(vectors), min(k, len(centroids))), np.int32)
    block_size = max(1, _BLOCK_PRODUCTS // len(centroids))
    for start in range(0, len(vectors), block_size):
        cosines = vectors[start : start + block_size] @ centroids.T
        for rank in range(nearest.shape[1]):
            nearest[start : start + block_size, rank] = best = cosines.argmax(axis=1)
            cosines[np.arange(len(best)), best] = -np.inf
    return nearest


def _build_tiles(assignments: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate vectors to tiles, each pairing a block of a cell's query vectors with a block of its indexed ones."""
    probes = assignments.select("*", posexplode("cells").alias("rank", "cell"))
    grid_shapes = probes.groupBy("cell").agg(
        ceil(count("*") / tile_rows).alias("height"),
        ceil(count_if(col("rank") == 0) / tile_rows).alias("width"),
    )
    # Safe to broadcast: there is one row per centroid, and the sample size bounds the number of centroids.
    with_shapes = probes.join(broadcast(grid_shapes.where("width > 0")), "cell")
    tiles = replicate_to_tiles(
        with_shapes, col("height"), col("width"), left=lit(True), right=col("rank") == 0
    )
    return tiles.select(
        "cell",
        "tile",
        size("embedding").alias("length"),
        "left",
        "right",
        *assignments.columns
    )


def _compare_tiles(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Return, per tile, each linked vector's link count and the minimum item of its tile-local component."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        items = tile["item"].to_numpy()
        copies = tile["copies"].to_numpy()
        query_rows, indexed_rows = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right")
        )
        cells = (
            tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        unit_vectors = to_unit_vectors(
            tile["embedding"].combine_chunks(), tile["length"][0].as_py()
        )
        a, b = np.nonzero(
            unit_vectors[query_rows] @ unit_vectors[indexed_rows].T >= min_cosine
        )
        a = query_rows.astype(np.int32)[a]
        b = indexed_rows.astype(np.int32)[b]
        # Vectors that probe each other's cells match twice; count the pair only where the query has the smaller item.
        is_mutual = np.zeros(len(a), bool)
        primary_cells = cells[a, 0]
        for probed_cells in cells.T:
            is_mutual |= probed_cells[b] == primary_cells
        keep_mask = ~is_mutual | (items[a] < items[b])
        a, b = a[keep_mask], b[keep_mask]
        link_counts = (
            np.bincount(a, copies[b], len(tile)) + np.bincount(b, copies[a], len(tile))
        ).astype(np.int64)
        linked_to = arrays.min_component_ids(items, a, b)
        return pa.table(
            {"item": items, "partners": link_counts, "linked_to": linked_to}
        ).filter(link_counts > 0)

    return tiles.groupBy("cell", "tile", "length").applyInArrow(
        compare_tile, "item long, partners long, linked_to long"
    )
