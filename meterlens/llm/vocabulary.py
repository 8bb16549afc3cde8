"""Assign word ids by descending frequency and encode the corpus as blocks of ids.

The vocabulary is a regular table that is joined, never broadcast. Words are deduplicated within each
block, so even the most frequent word enters the join only once per block. Words are shuffled as
lists, one per block and hash slot, which avoids per-word row and string sort overhead in Spark.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    count,
    expr,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from meterlens.llm import arrays
from meterlens.llm.frames import BATCH_BYTES, spread, text_or_empty
from meterlens.llm.packets import cells, pack, argsort_rows, unpack, unpack_narrow

BEGIN, UNKNOWN, FIRST_WORD = 0, 1, 2
# Words are never empty, so the empty string is a safe end-of-text marker.
END_WORD = ""
BLOCK_BYTES = BATCH_BYTES
# Most words are rare, so to avoid skew when assigning ids, words with count c are salted into _STRIPES / c stripes.
_STRIPES = 1024
# Target number of words per hash slot.
_SLOT_WORDS = 400_000
_WORD_LISTS = (
    StructType()
    .add("slot", LongType())
    .add("block", LongType())
    .add("words", ArrayType(StringType()))
    .add("values", ArrayType(LongType()))
)


class WordCounts(NamedTuple):
    """Word counts, run-length encoded by id. Stays small because N tokens have at most sqrt(2N) distinct counts."""

    counts: np.ndarray
    words: np.ndarray

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return int(self.counts @ self.words)

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the count of each id, or 0 for reserved ids."""
        ends = FIRST_WORD + arrays.lengths_to_offsets(self.words)
        counts = np.append(0, self.counts)
        # Most tokens have low ids, so a lookup table no longer than `ids` avoids a binary search for them.
        lookup = np.repeat(counts, np.diff(np.minimum(ends, len(ids)), prepend=0))
        id_counts = lookup.take(ids, mode="clip")
        misses = np.flatnonzero(ids >= len(lookup))
        id_counts[misses] = counts[
            np.searchsorted(ends[:-1], ids[misses], side="right")
        ]
        return id_counts


def build_word_blocks(
    docs: DataFrame, train: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Batch documents into blocks of distinct `words`, their training `counts`, and `tokens` indexing into `words`."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in arrays.iter_slices(batch["text"], block_bytes):
                yield _build_block(batch.slice(offset, len(texts)))
                offset += len(texts)
        # The worker is reused, and the NumPy stages that follow cannot use memory held by Arrow's pool.
        pa.default_memory_pool().release_unused()

    indexed_docs = spread(docs).select(
        monotonically_increasing_id().alias("number"),
        "doc_id",
        coalesce(train, lit(False)).alias("train"),
        text_or_empty().alias("text"),
    )
    return indexed_docs.mapInArrow(
        split_into_blocks,
        f"block long, tokens binary, numbers array<long>, doc_ids array<{id_type}>, train array<boolean>, "
        "lengths array<long>, words array<string>, counts array<long>, n_words long",
    )


def _build_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    words, indices, offsets = arrays.split_words(pc.ascii_lower(docs["text"]))
    tokens = np.insert(indices.astype(np.int64), offsets[1:], len(words))
    lengths = np.diff(offsets) + 1
    train_tokens = tokens[
        np.repeat(docs["train"].to_numpy(zero_copy_only=False), lengths)
    ]
    columns = {
        "numbers": docs["number"],
        "doc_ids": docs["doc_id"],
        "train": docs["train"],
        "lengths": pa.array(lengths),
        "words": pa.concat_arrays([words.cast(pa.string()), pa.array([END_WORD])]),
        "counts": pa.array(np.bincount(train_tokens, minlength=len(words) + 1)),
    }
    list_cols = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in columns.items()
    }
    packed = [pack(tokens[None])]
    return pa.record_batch(
        {
            "block": docs["number"][:1],
            "tokens": packed,
            **list_cols,
            "n_words": [len(words) + 1],
        }
    )


def _slot_count(blocks: DataFrame, n_extra_words: int = 0) -> int:
    n_words = (blocks.agg(F.sum("n_words")).first()[0] or 0) + n_extra_words
    return max(
        blocks.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_words / _SLOT_WORDS),
    )


def _partition_words(
    block: int | None, words: pa.Array, values: np.ndarray, n_slots: int
) -> pa.RecordBatch:
    """Hash-partition words and their values into one `_WORD_LISTS` row per non-empty slot."""
    slots = (arrays.hash_strings_vectorised(words) % np.uint64(n_slots)).astype(
        np.int64
    )
    order, (used_slots, sizes) = argsort_rows([slots]), np.unique(
        slots, return_counts=True
    )
    offsets = pa.array(arrays.lengths_to_offsets(sizes), pa.int32())
    list_cols = (
        pa.ListArray.from_arrays(offsets, column.take(order))
        for column in (words, pa.array(values))
    )
    return pa.record_batch(
        [used_slots, pa.array([block] * len(used_slots), pa.int64()), *list_cols],
        _WORD_LISTS.names,
    )


def count_words(blocks: DataFrame) -> DataFrame:
    """Return `(word, count)` aggregated over the training documents."""
    n_slots = _slot_count(blocks)

    def partition_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in cells(batches):
            counts = block["counts"].values.to_numpy()
            yield _partition_words(
                None,
                block["words"].values.filter(counts > 0),
                counts[counts > 0],
                n_slots,
            )

    def sum_counts(group: pa.Table) -> pa.Table:
        counts = pa.table(
            {
                "word": pc.list_flatten(group["words"]),
                "count": pc.list_flatten(group["values"]),
            }
        )
        sums = counts.group_by("word", use_threads=False).aggregate([("count", "sum")])
        return pa.table({"word": sums["word"], "count": sums["count_sum"]})

    partial_counts = blocks.select("words", "counts").mapInArrow(
        partition_counts, _WORD_LISTS
    )
    return partial_counts.groupBy("slot").applyInArrow(
        sum_counts, "word string, count long"
    )


def assign_word_ids(word_counts: DataFrame) -> DataFrame:
    """Add consecutive ids to `(word, count)` by descending frequency, avoiding a single-partition sort."""
    n_stripes = greatest(lit(1), expr(f"{_STRIPES} div count"))
    salted = word_counts.withColumn("stripe", pmod(xxhash64("word"), n_stripes))
    # Safe to collect: there are at most sqrt(2N) distinct counts, plus a few thousand extra stripes.
    sizes = salted.groupBy("count", "stripe").agg(count("*").alias("size")).toArrow()
    sizes = sizes.sort_by([("count", "descending"), ("stripe", "ascending")])
    starts = sizes.append_column(
        "first",
        pa.array(FIRST_WORD + arrays.lengths_to_offsets(sizes["size"].to_numpy())[:-1]),
    )
    ranked = salted.withColumn(
        "place",
        row_number().over(Window.partitionBy("count", "stripe").orderBy("word")),
    )
    joined = ranked.join(
        broadcast(word_counts.sparkSession.createDataFrame(starts)), ["count", "stripe"]
    )
    return joined.select("word", "count", expr("first + place - 1").alias("id"))


def collect_word_counts(vocabulary: DataFrame) -> WordCounts:
    """Collect the counts of a vocabulary built by `assign_word_ids` to the driver."""
    hist = (
        vocabulary.groupBy("count")
        .agg(count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    return WordCounts(hist["count"].to_numpy(), hist["words"].to_numpy())


def _ids_by_block(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return `(block, indexes, ids)`, mapping each block's local word indices to vocabulary ids."""
    n_slots = _slot_count(blocks, vocabulary.count())

    def partition_block_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in cells(batches):
            words = block["words"].values
            yield _partition_words(
                block["block"].as_py(), words, np.arange(len(words)), n_slots
            )

    def partition_vocabulary(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _partition_words(None, batch["word"], batch["id"].to_numpy(), n_slots)

    def lookup_ids(group: pa.Table) -> pa.Table:
        probe = group.filter(group["block"].is_valid())
        vocab = group.filter(group["block"].is_null())
        positions = pc.index_in(
            pc.list_flatten(probe["words"]),
            pc.list_flatten(vocab["words"]).combine_chunks(),
        )
        ids = (
            pc.list_flatten(vocab["values"])
            .combine_chunks()
            .take(positions.combine_chunks())
            .fill_null(UNKNOWN)
        )
        offsets = pa.array(
            arrays.lengths_to_offsets(pc.list_value_length(probe["words"]).to_numpy()),
            pa.int32(),
        )
        columns = {
            "block": probe["block"],
            "indexes": probe["values"],
            "ids": pa.ListArray.from_arrays(offsets, ids),
        }
        return pa.table(columns).combine_chunks()

    block_words = blocks.select("block", "words").mapInArrow(
        partition_block_words, _WORD_LISTS
    )
    vocab_words = vocabulary.select("word", "id").mapInArrow(
        partition_vocabulary, _WORD_LISTS
    )
    by_slot = block_words.unionByName(vocab_words).groupBy("slot")
    resolved_ids = by_slot.applyInArrow(
        lookup_ids, "block long, indexes array<long>, ids array<long>"
    )
    # Every task has words from every block, so partial aggregation before the shuffle would only add a sort.
    by_block = resolved_ids.repartition("block").groupBy("block")
    return by_block.agg(
        *(flatten(collect_list(name)).alias(name) for name in ("indexes", "ids"))
    )


def encode_blocks(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Map each block's `tokens` to vocabulary ids and drop the block-local word columns."""
    id_mappings = _ids_by_block(blocks, vocabulary)
    token_blocks = blocks.drop("words", "counts", "n_words")
    columns = token_blocks.columns

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = pa.array(
                [_encode_tokens(block) for block in cells([batch])], pa.binary()
            )
            yield batch.select(columns).set_column(
                columns.index("tokens"), "tokens", tokens
            )

    return token_blocks.join(id_mappings, "block", "left").mapInArrow(
        encode_batches, token_blocks.schema
    )


def _encode_tokens(block: dict[str, pa.Scalar]) -> bytes:
    tokens = unpack(block["tokens"].as_py())
    ids = np.full(tokens.max() + 1, UNKNOWN)
    if block["ids"].is_valid:
        ids[block["indexes"].values.to_numpy()] = block["ids"].values.to_numpy()
    return pack(ids[tokens])


def block_ngrams(block: dict[str, pa.Scalar], order: int) -> np.ndarray:
    """Return the n-gram of `order` ids ending at each token of an encoded block, left-padding texts with `BEGIN`."""
    (tokens,), lengths = (
        unpack_narrow(block["tokens"].as_py()),
        block["lengths"].values.to_numpy(),
    )
    ngrams = np.empty((order, len(tokens)), tokens.dtype)
    ngrams[-1] = tokens
    for position in reversed(range(order - 1)):
        ngrams[position, 1:] = ngrams[position + 1, :-1]
        ngrams[position, arrays.lengths_to_offsets(lengths)[:-1]] = BEGIN
    return ngrams


def repeat_per_token(block: dict[str, pa.Scalar], name: str) -> np.ndarray:
    """Expand the block's per-document column `name` to one value per token."""
    return np.repeat(
        block[name].values.to_numpy(zero_copy_only=False),
        block["lengths"].values.to_numpy(),
    )
