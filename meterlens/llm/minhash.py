"""Near-duplicate detection using MinHash LSH with sequential Bayesian pruning (Satuluri and Parthasarathy, 2012).

Documents with identical shingle sets are first grouped into one equivalence class. Classes that share
an LSH band become candidate pairs. Their signatures are compared one batch at a time, and a pair is pruned
as soon as the posterior probability that it meets the threshold falls below the configured miss
probability. The remaining pairs are verified on their full shingle sets, so there are no false positives.
"""

import math
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, least, lit, struct, when

from meterlens.llm import arrays
from meterlens.llm.buckets import find_linked_components
from meterlens.llm.components import with_component_min
from meterlens.llm.frames import (
    Scratch,
    add_struct_fields,
    deduplicate_documents,
    document_key,
    join_documents,
    keep,
    temp_column_name,
    spread,
    text_or_empty,
)
from meterlens.llm.joins import prefilter_by_bitmap, salted_join, collect_salt_bitmap

# A batch is 64 MinHash values. Four bits of each are stored, one long per bit plane, for fast bitwise comparison.
BATCH = 64
_BITS = 4
# Compute signatures on slices small enough for their shingles to stay in the CPU cache across all permutations.
_SLICE_BYTES = 512 << 10


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and candidate generation settings for MinHash deduplication.

    With the defaults, a pair exactly at the threshold shares no band with probability 1e-6, and is pruned
    with probability about `miss_probability`; both drop sharply for more similar pairs. The tile sizes
    limit the memory used by each side of a comparison and do not affect the results.
    """

    threshold: float = 0.85
    shingle_words: int = 5
    bands: int = 36
    band_rows: int = 7
    miss_probability: float = 1e-6
    tile_rows: int = 512
    tile_shingles: int = 1_000_000
    least_matches: tuple[int, ...] = field(init=False)

    def __post_init__(self) -> None:
        min_matches = (
            self._least_matches(BATCH * n_batches)
            for n_batches in range(1, self.batches + 1)
        )
        object.__setattr__(self, "least_matches", tuple(min_matches))

    @property
    def batches(self) -> int:
        """Number of signature batches needed to fill all bands."""
        return math.ceil(self.bands * self.band_rows / BATCH)

    def _least_matches(self, n_hashes: int) -> int:
        """Return the minimum number of matches out of `n_hashes` that a pair needs to avoid pruning.

        Under a uniform prior, the match probability has a Beta posterior, whose mass above the
        threshold is a binomial tail. The miss probability is split evenly across batches.
        """
        p_match = self.threshold + (1 - self.threshold) / 2**_BITS
        posterior = 0.0
        for matches in range(n_hashes):
            posterior += (
                math.comb(n_hashes + 1, matches)
                * p_match**matches
                * (1 - p_match) ** (n_hashes + 1 - matches)
            )
            if posterior >= self.miss_probability / self.batches:
                return matches
        return n_hashes

    def survivors(
        self, sketches: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of `sketches` row indices that pass every batch. Pruned pairs skip later batches."""
        matches = np.zeros(len(a), np.int32)
        for min_matches, batch in zip(
            self.least_matches,
            sketches.view(np.uint64).T.reshape(self.batches, _BITS, -1),
        ):
            matches += BATCH - np.bitwise_count(
                np.bitwise_or.reduce(batch.take(a, 1) ^ batch.take(b, 1))
            )
            passed = matches >= min_matches
            a = a[passed]
            b = b[passed]
            matches = matches[passed]
        return a, b


def near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (minimum id in the connected component) and `kept` (the row has that id).

    Text is split on ASCII whitespace, and only A to Z are lowercased. A shingle set holds the 64-bit hashes
    of the distinct n-grams of `shingle_words` words; a shorter text yields a single shingle. Two documents
    are linked if the Jaccard similarity of their sets meets the threshold.

    Rows with no words or a null id are never linked and are always kept. Rows that share
    an id are evaluated separately, each on its own text.
    """
    result_col = temp_column_name()
    joined = join_documents(
        docs, _find_duplicate_components(docs, config), "left", result_col
    )
    return add_struct_fields(
        joined, col(result_col), ["n_shingles", "component_id", "kept"]
    ).drop(result_col)


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the original rows that `near_duplicates` marks as kept, deduplicated by id and text."""
    docs = deduplicate_documents(docs)
    duplicates = keep(
        _find_duplicate_components(docs, config)
        .where("NOT kept")
        .select("doc_id", "text_hash"),
        "near-copies",
    )
    return join_documents(docs, duplicates, "left_anti")


def _find_duplicate_components(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return a materialized table with the component of each distinct (id, text) pair."""

    @arrow_udf("item long, n_shingles long, sketch array<long>, buckets array<long>")
    def signature_udf(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(
            lambda chunk: compute_signatures(chunk, config), texts, _SLICE_BYTES
        )

    def find_edges(tiles: DataFrame) -> DataFrame:
        return tiles.groupBy("bucket", "tile").applyInArrow(
            lambda tile: _find_tile_edges(tile, config), "a long, b long"
        )

    def fetch_texts(candidates: DataFrame) -> DataFrame:
        candidate_keys = candidates.select(
            "item", col("id").alias("doc_id"), "text_hash"
        )
        texts = prefilter_by_bitmap(docs, candidate_keys, "doc_id").select(
            *document_key(), text_or_empty().alias("content")
        )
        join_keys = ["doc_id", "text_hash"]
        return (
            texts.dropDuplicates(join_keys)
            .join(candidate_keys, join_keys)
            .select("item", "content")
        )

    with Scratch(docs.sparkSession, "minhash") as scratch:
        signatures = spread(docs).select(
            *document_key(), signature_udf(text_or_empty()).alias("signature")
        )
        signatures = scratch.table(
            signatures.select("doc_id", "text_hash", "signature.*")
        )
        is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
        member = struct(
            col("doc_id").alias("id"), "text_hash", "n_shingles", "sketch", "buckets"
        )
        representative = F.min(member).alias("first")
        classes = (
            signatures.where(is_linkable)
            .groupBy("item")
            .agg(representative, collect_salt_bitmap("doc_id"))
        )
        classes = scratch.table(classes.select("item", "salts", "first.*"))
        load = greatest(
            col("n_shingles") / config.tile_shingles, lit(1 / config.tile_rows)
        )
        components = find_linked_components(
            classes.withColumn("load", least(load, lit(1.0))),
            fetch_texts,
            find_edges,
            scratch,
        )

        classes = with_component_min(classes, components, "id").select(
            "item", "salts", "least"
        )
        members = signatures.select(
            "doc_id", "text_hash", "n_shingles", "item"
        ).distinct()
        component_id = when(is_linkable, col("least")).otherwise(col("doc_id"))
        result = salted_join(members, classes, "item", "doc_id", "left").select(
            "doc_id",
            "text_hash",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return keep(result, "near-duplicates")


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words, word_indices, offsets = arrays.split_words(pc.ascii_lower(texts))
    lengths = np.diff(offsets)
    # Zero-pad each text so that a short one still yields a full shingle.
    starts = offsets[:-1] + np.arange(len(texts)) * (shingle_words - 1)
    padded = np.zeros(offsets[-1] + (len(texts) + 1) * (shingle_words - 1), np.uint64)
    padded[arrays.concat_ranges(starts, lengths)] = arrays.hash_strings(words)[
        word_indices
    ]
    hashes = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for i in range(shingle_words):
        hashes = arrays.mix64(hashes + padded[i : i + len(hashes)])

    shingle_sets = []
    for start, length in zip(starts.tolist(), lengths.tolist()):
        shingles = np.sort(
            hashes[start : start + max(length - shingle_words + 1, min(length, 1))]
        )
        is_duplicate = shingles[1:] == shingles[:-1]
        shingle_sets.append(
            np.delete(shingles, np.flatnonzero(is_duplicate))
            if is_duplicate.any()
            else shingles
        )
    return shingle_sets


def compute_signatures(texts: pa.Array, config: MinHashConfig) -> pa.StructArray:
    """Compute each text's shingle set hash, shingle count, bit-plane signature and LSH band keys."""
    shingle_sets = build_shingle_sets(texts, config.shingle_words)
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets], np.int64)
    shingles = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(
        np.uint32
    ) | np.uint32(1)
    non_empty = np.flatnonzero(sizes)
    starts = arrays.lengths_to_offsets(sizes)[non_empty]
    seeds = arrays.mix64(np.arange(1, config.batches * BATCH + 1)) | np.uint64(1)
    min_hashes = np.zeros((len(seeds), len(shingle_sets)), np.uint32)
    permuted = np.empty_like(shingles)
    for row, multiplier in zip(min_hashes, seeds.astype(np.uint32)):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts
        )

    mixed = arrays.mix64(np.ascontiguousarray(min_hashes.T) + seeds)
    band_keys = (
        mixed[:, : config.bands * config.band_rows]
        .reshape(-1, config.band_rows)
        .sum(axis=1)
    )
    low_bits = (
        mixed.astype(np.uint8).reshape(-1, 1, BATCH)
        >> np.arange(_BITS, dtype=np.uint8)[:, None]
        & 1
    )

    def to_list_array(values: np.ndarray) -> pa.Array:
        longs = values.ravel().view(np.int64)
        return pa.FixedSizeListArray.from_arrays(
            longs, len(longs) // len(shingle_sets)
        ).cast(pa.list_(pa.int64()))

    set_hashes = np.array(
        [xxhash.xxh3_64_intdigest(shingle_set) for shingle_set in shingle_sets],
        np.uint64,
    ).view(np.int64)
    bit_planes = np.packbits(low_bits, axis=2)
    return arrays.make_struct_array(
        item=set_hashes,
        n_shingles=sizes,
        sketch=to_list_array(bit_planes),
        buckets=to_list_array(band_keys),
    )


def _find_tile_edges(tile: pa.Table, config: MinHashConfig) -> pa.Table:
    """Prune and verify a tile's candidate pairs, and return a minimal set of edges connecting the matches."""
    left, right, rank, nodes = (
        tile[name].to_numpy() for name in ("left", "right", "rank", "node")
    )
    left = np.flatnonzero(left)
    right = np.flatnonzero(right)
    a, b = np.nonzero(rank[left, None] < rank[right])
    a, b = config.survivors(
        pc.list_flatten(tile["sketch"]).to_numpy().reshape(len(tile), -1),
        left[a],
        right[b],
    )
    if len(a):
        candidates = np.flatnonzero(np.bincount(np.append(a, b)))
        texts = tile["content"].take(candidates).combine_chunks()
        is_match = _meets_jaccard_threshold(
            texts,
            np.searchsorted(candidates, a),
            np.searchsorted(candidates, b),
            config,
        )
        a, b = a[is_match], b[is_match]
    edges = np.stack([nodes, arrays.min_component_ids(nodes, a, b)]).astype(np.int64)
    return pa.table(list(edges[:, edges[0] != edges[1]]), ["a", "b"])


def _meets_jaccard_threshold(
    texts: pa.Array, a: np.ndarray, b: np.ndarray, config: MinHashConfig
) -> np.ndarray:
    """Check each pair of texts against the Jaccard threshold, using exact arithmetic on their full shingle sets.

    Each shingle that occurs in more than one text is assigned a bit, so intersection sizes are popcounts.
    """
    shingle_sets = build_shingle_sets(texts, config.shingle_words)
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    _, shingle_ids, doc_freq = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    text_idx = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared]
    bit_idx = np.cumsum(doc_freq > 1)[shingle_ids[is_shared]]
    bitmaps = np.zeros((len(shingle_sets), bit_idx.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        text_idx * bitmaps.shape[1] + bit_idx // 64,
        np.uint64(1) << (bit_idx % 64).astype(np.uint64),
    )
    blocks = np.array_split(
        np.arange(len(a)), 1 + len(a) * bitmaps[0].nbytes // _SLICE_BYTES
    )
    n_shared = np.concatenate(
        [
            np.bitwise_count(bitmaps[a[block]] & bitmaps[b[block]]).sum(1, np.int64)
            for block in blocks
        ]
    )
    threshold = Fraction(config.threshold).limit_denominator()
    return n_shared * threshold.denominator >= threshold.numerator * (
        sizes[a] + sizes[b] - n_shared
    )
