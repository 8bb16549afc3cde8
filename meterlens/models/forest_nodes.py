"""Train a random forest on the full training set and represent it as a DataFrame of nodes.

Large nodes are split using histograms built per partition and summed in a shuffle. Deep nodes are numerous
and have few rows, so their histograms would be far larger than the data. Once a node is small enough, its
rows are instead shuffled to a single group, which grows the whole subtree. Nodes at the same position in
different trees contain mostly the same rows, even if their splits differ. They share a group and one copy of
each row, since a row's bootstrap count can be derived from its row id and the tree.

Histogram subtraction means only the smaller sibling is scanned; the larger one's histogram is the parent's minus that.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from meterlens.sources.workspace import materialize

BINS = 32
# As in MLlib, bin edges are computed from a sample of this size. All rows are then binned and used for training.
_EDGE_ROWS = 10_000
# These limit per-task memory and runtime without affecting the resulting trees.
_BLOCK_ROWS = 250_000
_BRANCH_ROWS = 250_000
_TREES_PER_GROUP = 10
# Below this row count, building a histogram directly is about as cheap as histogram subtraction.
_THICK_ROWS = 256

# The root is node 1, and node n has children 2n and 2n + 1. Bins <= `cut` go left. Leaves have `feature` -1.
_NODES = pa.schema(
    dict.fromkeys(["tree", "node", "feature", "cut"], pa.int64())
    | dict.fromkeys(
        ["gain", "left_weight", "rows", "weight", "total", "squares"], pa.float64()
    )
)
_ROWS = "bins binary, labels binary, numbers binary"
# The Poisson(1) CDF at 0, 1, 2, ...
_POISSON = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))
_DRAWS = np.searchsorted(_POISSON, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(
    np.uint8
)

# The splits from the root to a node, each as (feature, cut, side), where side is 0 for left and 1 for right.
Path = tuple[tuple[int, int, int], ...]
# Nodes processed together, as a mapping from each path to the trees that contain it.
NodeGroup = dict[Path, list[int]]


class _Rows(NamedTuple):
    """Binned training rows. `bins` has shape (features, rows), with each row's bins contiguous for fast copying."""

    bins: np.ndarray
    labels: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, block: dict[str, bytes]) -> "_Rows":
        dtypes = np.uint8, np.float64, np.uint64
        bins, labels, row_ids = map(
            np.frombuffer, (block[name] for name in cls._fields), dtypes
        )
        return cls(bins.reshape(len(labels), -1).T, labels, row_ids)

    def to_block(self, **keys: list) -> pa.RecordBatch:
        return pa.record_batch(
            keys
            | {name: [values.T.tobytes()] for name, values in self._asdict().items()}
        )

    def where(self, mask: np.ndarray) -> "_Rows":
        row_idx = np.flatnonzero(mask)
        return _Rows(*(values.T.take(row_idx, axis=0).T for values in self))

    def reaching(self, groups: Sequence[NodeGroup]) -> Iterator[tuple[int, "_Rows"]]:
        """Yield each group's id and the rows that reach any of its nodes. Each distinct split is evaluated once."""

        @cache
        def get_bitmap(feature: int, cut: int, side: int) -> np.ndarray:
            return np.packbits((self.bins[feature] > cut) == bool(side))

        root_bitmap = np.packbits(np.ones(len(self.labels), bool))
        for group_id, group in enumerate(groups):
            bitmaps = (
                reduce(
                    np.bitwise_and, (get_bitmap(*split) for split in path), root_bitmap
                )
                for path in group
            )
            if (group_bitmap := reduce(np.bitwise_or, bitmaps)).any():
                yield group_id, self.where(np.unpackbits(group_bitmap).view(bool))

    def drawn(self, seed: int, tree: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bins, labels and counts of a tree's bootstrap sample, hashing row ids with SplitMix64."""
        tree_seed = np.random.SeedSequence([seed % 2**64, tree]).generate_state(
            1, np.uint64
        )
        state = tree_seed + self.numbers * np.uint64(0x9E3779B97F4A7C15)
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            state = (state ^ state >> np.uint64(shift)) * np.uint64(multiplier)
        counts = _DRAWS.take((state >> np.uint64(48)).view(np.int64))
        row_idx = np.flatnonzero(counts > 0)
        return (
            self.bins.T.take(row_idx, axis=0).T,
            self.labels.take(row_idx),
            counts.take(row_idx).astype(float),
        )


def compute_bin_edges(rows: DataFrame) -> tuple[float, list[np.ndarray]]:
    """Estimate the median label and each feature's quantile bin edges from a sample of (label, features...) rows."""
    sample = (
        rows.orderBy(xxhash64(*rows.columns), *rows.columns).limit(_EDGE_ROWS).toArrow()
    )
    labels, *features = map(_to_finite_array, sample.columns)
    edges = []
    for feature in features:
        values, counts = np.unique(feature, return_counts=True)
        midpoints = values[:-1] / 2 + values[1:] / 2
        if len(values) > BINS:
            target_ranks = np.arange(1, BINS)[:, None] * len(feature) / BINS
            midpoints = midpoints[
                np.unique(np.abs(np.cumsum(counts)[:-1] - target_ranks).argmin(axis=1))
            ]
        edges.append(midpoints)
    return float(np.median(labels)), edges


def build_binned_blocks(
    rows: DataFrame, center: float, edges: Sequence[np.ndarray]
) -> DataFrame:
    """Materialize (label, features...) rows as blocks of binned features, labels minus `center`, and row ids."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_rows = [], 0
        for batch in batches:
            labels, *features = map(_to_finite_array, batch.columns[1:])
            bins = np.array(
                [np.searchsorted(*pair) for pair in zip(edges, features, strict=True)],
                np.uint8,
            )
            buffer.append((bins, labels - center, batch.column(0).to_numpy()))
            n_rows += len(batch)
            if n_rows >= _BLOCK_ROWS:
                yield _Rows(*map(np.hstack, zip(*buffer))).to_block()
                buffer, n_rows = [], 0
        if n_rows:
            yield _Rows(*map(np.hstack, zip(*buffer))).to_block()

    return materialize(
        rows.select(monotonically_increasing_id(), "*").mapInArrow(
            encode_partition, _ROWS
        )
    )


def grow_nodes(blocks: DataFrame, trees: int, depth: int, seed: int) -> DataFrame:
    """Grow all trees and return one row per node with its split, squared error reduction and label statistics."""
    large = {(tree, 1): () for tree in range(trees)}
    nodes_to_scan = {(): list(range(trees))}
    small = defaultdict(list)
    upper_levels = []
    level = None
    while large:
        level = _split_large_nodes(
            _summarize_partitions(blocks, nodes_to_scan, seed), level, set(large), depth
        )
        upper_levels.append(level.drop("summary").toArrow())
        paths, large, nodes_to_scan = large, {}, defaultdict(list)
        for node in upper_levels[-1].to_pylist():
            if node["feature"] >= 0:
                tree, weights = node["tree"], (
                    node["left_weight"],
                    node["weight"] - node["left_weight"],
                )
                children = [
                    (*paths[tree, node["node"]], (node["feature"], node["cut"], side))
                    for side in (0, 1)
                ]
                for path, weight in zip(children, weights, strict=True):
                    if weight > _BRANCH_ROWS:
                        large[tree, _node_number(path)] = path
                    else:
                        small[path].append(tree)
                if max(weights) > _BRANCH_ROWS:
                    nodes_to_scan[children[np.argmin(weights)]].append(tree)
    nodes = blocks.sparkSession.createDataFrame(
        pa.concat_tables(upper_levels).combine_chunks()
    )
    return (
        nodes.unionByName(_grow_small(blocks, _group_similar_nodes(small), depth, seed))
        if small
        else nodes
    )


def _to_finite_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = np.array(column, float)
    if not np.isfinite(values).all():
        raise ValueError("a forest needs finite features and labels, without nulls")
    return values


def _group_similar_nodes(trees_by_path: NodeGroup) -> list[NodeGroup]:
    """Group nodes that share a node number, sorting by path features and then cuts to keep similar nodes together."""
    nodes_by_number, groups = defaultdict(list), []
    for path in sorted(trees_by_path, key=lambda path: list(zip(*path))):
        nodes_by_number[_node_number(path)] += [
            (path, tree) for tree in sorted(trees_by_path[path])
        ]
    for nodes in nodes_by_number.values():
        for i, (path, tree) in enumerate(nodes):
            if i % _TREES_PER_GROUP == 0:
                groups.append({})
            groups[-1].setdefault(path, []).append(tree)
    return groups


def _node_number(path: Path) -> int:
    return reduce(lambda node, split: 2 * node + split[-1], path, 1)


def _rows_by_group(
    batches: Iterable[pa.RecordBatch], groups: Sequence[NodeGroup]
) -> Iterator[tuple[int, _Rows]]:
    """For each block, yield (group id, rows) for every group that its rows reach."""
    for batch in batches:
        for block in range(len(batch)):
            yield from _Rows.of(*batch.slice(block, 1).to_pylist()).reaching(groups)


def _compute_node_stats(
    slots: np.ndarray, nodes: int, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return each node's row count, total weight, and weighted sums of labels and squared labels."""
    weighted = counts * labels
    return np.array(
        [
            np.bincount(slots, values, nodes)
            for values in (None, counts, weighted, weighted * labels)
        ]
    )


def _histograms(
    slots: np.ndarray,
    nodes: int,
    bins: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield a (node, bin) histogram per feature, with weights in the real part and label sums in the imaginary part."""
    packed_stats = counts + 1j * (counts * labels)
    node_offsets = slots * BINS
    flat_idx = np.empty_like(node_offsets)
    for feature_bins in bins:
        histogram = np.zeros(nodes * BINS, complex)
        np.add.at(
            histogram, np.add(node_offsets, feature_bins, out=flat_idx), packed_stats
        )
        yield histogram.reshape(nodes, BINS)


def _find_best_splits(
    histograms: Iterable[np.ndarray], nodes: int
) -> tuple[np.ndarray, ...]:
    """Return the feature, cut, gain and left child weight of the split that most reduces each node's squared error."""
    features, cuts = np.full((2, nodes), -1)
    best_gains, left_weights = np.zeros((2, nodes))
    for feature, histogram in enumerate(histograms):
        left = histogram.cumsum(axis=1)
        weight = left.real[:, -1:]
        label_sum = left.imag[:, -1:]
        denominators = left.real * (weight - left.real) * weight
        gains = np.square(left.imag * weight - left.real * label_sum) / np.maximum(
            denominators, 1
        )
        cut = gains.argmax(axis=1)
        improved = np.flatnonzero(gains[np.arange(nodes), cut] > best_gains)
        idx = improved, cut[improved]
        (
            features[improved],
            cuts[improved],
            best_gains[improved],
            left_weights[improved],
        ) = (feature, idx[1], gains[idx], left.real[idx])
    return features, cuts, best_gains, left_weights


def _subtract_histograms(parent: np.ndarray, sibling: np.ndarray) -> np.ndarray:
    """Subtract sibling histograms from the parent's, zeroing empty bins to remove floating-point residue."""
    difference = parent - sibling
    return np.where(difference.real == 0, 0, difference)


def _summarize_partitions(
    blocks: DataFrame, trees_by_path: NodeGroup, seed: int
) -> DataFrame:
    """Compute per-partition node statistics and histograms as `(tree, node, summary)`, without shuffling rows."""
    paths = list(trees_by_path)

    def summarize_node(rows: _Rows, tree: int) -> np.ndarray:
        bins, labels, counts = rows.drawn(seed, tree)
        slots = np.zeros(len(labels), np.int64)
        parts = _compute_node_stats(slots, 1, labels, counts), *_histograms(
            slots, 1, bins, labels, counts
        )
        return np.concatenate(parts, axis=None)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = defaultdict(int)
        for i, rows in _rows_by_group(
            batches, [{path: trees_by_path[path]} for path in paths]
        ):
            summaries[paths[i]] += np.array(
                [summarize_node(rows, tree) for tree in trees_by_path[paths[i]]]
            )
        for path, path_summaries in summaries.items():
            nodes = {
                "tree": trees_by_path[path],
                "node": [_node_number(path)] * len(path_summaries),
            }
            yield pa.record_batch(
                nodes | {"summary": [summary.tobytes() for summary in path_summaries]}
            )

    return blocks.mapInArrow(
        aggregate_partition, "tree long, node long, summary binary"
    )


def _split_large_nodes(
    summaries: DataFrame,
    parent_level: DataFrame | None,
    large: set[tuple[int, int]],
    depth: int,
) -> DataFrame:
    """Find splits for one level of `large` (tree, node) pairs and return the nodes with their merged `summary`.

    `summaries` is the output of `_summarize_partitions` for these nodes or their siblings.
    """
    schema = _NODES.append(pa.field("summary", pa.binary()))

    def split_siblings(key: tuple[pa.Scalar, ...], partials: pa.Table) -> pa.Table:
        (tree, parent), merged = (value.as_py() for value in key), defaultdict(int)
        # Sort so that floating-point rounding in the sum does not depend on shuffle order.
        for node, partial in sorted(
            zip(
                partials["node"].to_pylist(),
                partials["summary"].to_pylist(),
                strict=True,
            )
        ):
            merged[node] += np.frombuffer(partial, complex)
        if not (
            nodes := [
                node for node in (2 * parent, 2 * parent + 1) if (tree, node) in large
            ]
        ):
            return schema.empty_table()
        node_summaries = np.array(
            [
                (
                    merged[node]
                    if node in merged
                    else _subtract_histograms(merged[parent], merged[node ^ 1])
                )
                for node in nodes
            ]
        )
        stats, histograms = np.split(node_summaries, [4], axis=1)
        feature_histograms = histograms.reshape(len(nodes), -1, BINS).swapaxes(0, 1)
        splits = _find_best_splits(
            feature_histograms if parent.bit_length() < depth else [], len(nodes)
        )
        columns = [
            [tree] * len(nodes),
            nodes,
            *splits,
            *stats.real.T,
            [summary.tobytes() for summary in node_summaries],
        ]
        return pa.table(columns, schema=schema)

    keyed_by_parent = summaries.withColumn("parent", shiftright("node", 1))
    if parent_level is not None:
        keyed_by_parent = keyed_by_parent.unionByName(
            parent_level.select(*summaries.columns, col("node").alias("parent"))
        )
    return materialize(
        keyed_by_parent.groupBy("tree", "parent").applyInArrow(
            split_siblings, from_arrow_schema(schema)
        )
    )


def _grow_subtree(
    rows: _Rows, path: Path, tree: int, depth: int, seed: int
) -> Iterator[pa.Table]:
    """Grow the subtree rooted at `path` from the rows that reach it, yielding one table of nodes per level."""
    bins, labels, counts = rows.drawn(seed, tree)
    nodes, slots, row_idx = (
        np.array([_node_number(path)]),
        np.zeros(len(labels), np.int64),
        np.arange(len(labels)),
    )
    # The previous level's nodes with at least _THICK_ROWS rows, and their per-feature histograms.
    cached_nodes, cached_histograms = nodes[:0], [np.zeros((0, BINS), complex)] * len(
        bins
    )

    def build_histograms(
        sizes: np.ndarray, cacheable: np.ndarray
    ) -> Iterator[np.ndarray]:
        larger_siblings = (
            cacheable[sizes[cacheable] > sizes[cacheable ^ 1]]
            if len(cached_nodes)
            else cacheable[:0]
        )
        parents = np.searchsorted(cached_nodes, nodes[larger_siblings] // 2)
        needs_scan = np.ones(len(nodes), bool)
        needs_scan[larger_siblings] = False
        scan_idx = np.flatnonzero(needs_scan.take(slots))
        scan_rows = (
            bins.T.take(row_idx.take(scan_idx), axis=0).T,
            labels.take(scan_idx),
            counts.take(scan_idx),
        )
        for feature, histogram in enumerate(
            _histograms(slots.take(scan_idx), len(nodes), *scan_rows)
        ):
            histogram[larger_siblings] = _subtract_histograms(
                cached_histograms[feature][parents], histogram[larger_siblings ^ 1]
            )
            cached_histograms[feature] = histogram[cacheable]
            yield histogram

    for level in range(len(path), depth + 1):
        stats = _compute_node_stats(slots, len(nodes), labels, counts)
        cacheable = np.flatnonzero(stats[0] >= _THICK_ROWS)
        features, cuts, *_ = splits = _find_best_splits(
            build_histograms(stats[0], cacheable) if level < depth else [], len(nodes)
        )
        yield pa.table(
            [np.full_like(nodes, tree), nodes, *splits, *stats], schema=_NODES
        )
        if not (is_split := features >= 0).any():
            return
        if not is_split.all():
            active_idx = np.flatnonzero(is_split.take(slots))
            row_idx, labels, counts, slots = (
                values.take(active_idx) for values in (row_idx, labels, counts, slots)
            )
        is_right = bins.T.take(row_idx * len(bins) + features.take(slots)) > cuts.take(
            slots
        )
        cached_nodes = nodes[cacheable]
        nodes, slots = (2 * nodes[is_split, None] + [0, 1]).ravel(), (
            2 * is_split.cumsum() - 2
        ).take(slots) + is_right


def _grow_small(
    blocks: DataFrame, groups: Sequence[NodeGroup], depth: int, seed: int
) -> DataFrame:
    """Shuffle rows to their node groups and grow the subtree rooted at each small node."""

    def assign_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_id, rows in _rows_by_group(batches, groups):
            yield rows.to_block(group=[group_id])

    def grow_group(group_blocks: pa.Table) -> pa.Table:
        levels = []
        for path, trees in groups[group_blocks["group"][0].as_py()].items():
            node_blocks = (
                rows
                for _, rows in _rows_by_group(
                    group_blocks.to_batches(), [{path: trees}]
                )
            )
            rows = _Rows(
                *map(
                    np.hstack,
                    zip(
                        *sorted(node_blocks, key=lambda block: block.numbers.tobytes())
                    ),
                )
            )
            levels += [
                level
                for tree in trees
                for level in _grow_subtree(rows, path, tree, depth, seed)
            ]
        return pa.concat_tables(levels).combine_chunks()

    # These partitions are small but CPU-heavy, so set an explicit count to stop Spark from coalescing them by size.
    partitioned = blocks.mapInArrow(assign_groups, f"group long, {_ROWS}").repartition(
        len(groups), "group"
    )
    return partitioned.groupBy("group").applyInArrow(
        grow_group, from_arrow_schema(_NODES)
    )
