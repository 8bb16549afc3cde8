"""Remove exact and near-duplicate lines across a corpus.

Lines are normalised, and exact duplicates are collapsed into one variant first. Each variant uses its
rarest word 4-grams as blocking keys; similar lines always share at least one (see `gram_keys`). Variants
with such a key are also keyed by the blocks of a SimHash (Charikar, 2002) of their distinct words.
Variants that share a key are linked if their edit similarity meets the threshold, and only the first
occurrence in each connected component is kept. The components match those of an all-pairs comparison.

Only DataFrame functions are used.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    arrays_overlap,
    bit_count,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    decode,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    lower,
    lpad,
    map_from_arrays,
    map_values,
    map_zip_with,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from meterlens.llm.buckets import find_linked_components
from meterlens.llm.frames import (
    Scratch,
    deduplicate_documents,
    document_key,
    join_documents,
    keep,
    temp_column_name,
    spread,
    text_or_empty,
)
from meterlens.llm.gram_keys import build_prefix_keys
from meterlens.llm.joins import (
    prefilter_by_bitmap,
    filter_by_keys,
    salted_join,
    collect_salt_bitmap,
    with_group_aggregates,
)

_TILE_ROWS = 512
# Up to this length, computing the exact edit distance costs no more than computing a bound.
_SHORT_LINE_WORDS = 64
_LONG_LINE_WORDS = 1024
# Near-duplicates stay aligned well enough to be compared in chunks of this length.
_PIECE_WORDS = 32
# Matches word separators, except a single space, which needs no replacement.
_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}](?:[^\p{L}\p{M}\p{N}]++|(?<! ))"
# Updating an aggregate costs more than summing votes within a row, so batch several words per row.
_WORDS_PER_ROW = 4
# One byte of a word's hash decides whether it is sampled for a sparse block. This caps the threshold (out of 256).
_MAX_VOTING_WORDS = 180
# Size of a line's word bitmap, in longs.
_SKETCH_LONGS = 4


class _PackedCounters(NamedTuple):
    """Counters packed into one long, so a single addition counts several bits of a word's hash."""

    count: int
    width: int

    @property
    def ones(self) -> int:
        return sum(1 << self.width * lane for lane in range(self.count))

    @property
    def capacity(self) -> int:
        return (1 << self.width - 1) - 1

    def tallies(self, hash_cols: list[str], num_bits: int) -> list[Column]:
        """Return aggregates for the number of voting words (nonzero hashes), then their packed per-bit counts."""
        voter_count = " + ".join(f"int({hash_col} != 0)" for hash_col in hash_cols)
        shifts = range(num_bits // self.count)
        bit_counts = (
            " + ".join(
                f"(shiftright({hash_col}, {shift}) & {self.ones})"
                for hash_col in hash_cols
            )
            for shift in shifts
        )
        return [F.sum(expr(term)) for term in (voter_count, *bit_counts)]

    def majority(self, count_cols: list[str], min_voters: float) -> Column:
        """Return the bitwise majority, or null if the voter count is below `min_voters` or exceeds `capacity`."""
        voter_count_col, *bit_count_cols = count_cols
        # The bias sets a counter's top bit if and only if more than half of the voters set that bit.
        bias = f"({self.capacity} - shiftright({voter_count_col}, 1)) * {self.ones}"
        top_bits = (
            f"shiftright({name} + {bias}, {self.width - 1}) & {self.ones}"
            for name in bit_count_cols
        )
        majority_bits = " | ".join(
            f"shiftleft({bits}, {shift})" for shift, bits in enumerate(top_bits)
        )
        return when(
            col(voter_count_col).between(min_voters, self.capacity), expr(majority_bits)
        )


_WIDE = _PackedCounters(count=4, width=15)
_NARROW = _PackedCounters(count=8, width=7)


@dataclass(frozen=True)
class SimHashConfig:
    """Similarity threshold and SimHash blocking options. Only `min_similarity` affects the result.

    An n-gram bucket may contain unrelated lines. A SimHash bucket rarely does, so it links a large
    cluster of near-duplicates in linear time, before mixed buckets are compared pairwise.

    By the pigeonhole principle, two hashes whose Hamming distance is less than their number of blocks
    share a block (Manku, Jain and Das Sarma, 2007). All words contribute to the first `blocks`, so one edit
    to a short line often flips bits in each. The `sparse_blocks` that follow each use only about
    `sparse_voters` words, sampled by hash, so most edits leave at least one of them unchanged.

    Random collisions grow quadratically with the number of distinct lines. For billions of lines, raise
    `block_bits` to 56 and increase `sparse_voters` as well.
    """

    min_similarity: float = 0.8
    blocks: int = 3
    block_bits: int = 32
    sparse_blocks: int = 4
    sparse_voters: int = 12

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")
        if self.block_bits not in range(8, 57, 8) or self.sparse_blocks > 8:
            raise ValueError(
                "block_bits must be a multiple of 8 up to 56, and sparse_blocks at most 8"
            )


def dedup_lines(docs: DataFrame, config: SimHashConfig = SimHashConfig()) -> DataFrame:
    """Remove duplicate lines from `text`, adding `n_lines` (original count) and `removed_lines` (zero-based indices).

    Lines are compared as lowercased alphanumeric tokens. Edit similarity is 1 minus the ratio of the
    word-level Levenshtein distance to the longer line's word count. The occurrence with the lowest
    `doc_id`, then the lowest line number, is kept.

    Lines without a letter or digit are always kept, as are null and empty texts. A text with all lines
    removed becomes empty. Rows with the same ID and text are deduplicated to one row. Null IDs sort
    last, and different texts with the same ID are ordered by hash.
    """
    docs = deduplicate_documents(docs)
    removals_col = temp_column_name()
    removals = _find_lines_to_remove(docs, config)
    removed_indices = col(removals_col)["lines"]
    lines = split(text_or_empty(), "\n")
    return (
        join_documents(docs, removals, "left", removals_col)
        .withColumns(
            {
                "n_lines": when(text_or_empty() == "", 0)
                .otherwise(size(lines))
                .cast("long"),
                "removed_lines": coalesce(removed_indices, array().cast("array<int>")),
                "text": when(removed_indices.isNull(), col("text")).otherwise(
                    _join_remaining_lines(lines, removed_indices)
                ),
            }
        )
        .drop(removals_col)
    )


def drop_repeated_lines(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Deduplicate like `dedup_lines`, but keep the input columns and drop documents that become blank."""
    docs = deduplicate_documents(docs)
    removals_col = temp_column_name()
    removals = _find_lines_to_remove(docs, config)
    removed_indices = col(removals_col)["lines"]
    text = when(removed_indices.isNull(), col("text")).otherwise(
        _join_remaining_lines(split("text", "\n"), removed_indices)
    )
    deduplicated = join_documents(docs, removals, "left", removals_col).withColumn(
        "text", explode(array(text))
    )
    return deduplicated.where(removed_indices.isNull() | col("text").rlike(r"\S")).drop(
        removals_col
    )


def normalise_line(line: Column) -> Column:
    """Lowercase a line and join its words with single spaces."""
    return trim(regexp_replace(lower(line), _SEPARATOR_PATTERN, " "))


def simhash(variants: DataFrame, config: SimHashConfig) -> DataFrame:
    """Compute `(item, blocks)` from `(item, line)` rows. Each bit of a block is a majority vote over distinct words.

    A sparse block with fewer than two thirds of `sparse_voters` is null, since it would match unrelated lines.
    A line whose distinct words exceed the counter capacity is split into chunks, with one output row each.
    """
    distinct_words = variants.select(
        "item", array_distinct(split("line", " ")).alias("words")
    )
    sampling_threshold = least(
        ceil(256 * config.sparse_voters / size("words")), lit(_MAX_VOTING_WORDS)
    )
    offsets = range(_WORDS_PER_ROW)
    rows = distinct_words.withColumns(
        {"voting": sampling_threshold, "size": size("words")}
    )
    rows = rows.withColumn(
        "at", expr(f"explode(sequence(0, size - 1, {_WORDS_PER_ROW}))")
    )
    rows = rows.withColumns(
        {f"hash_{k}": expr(f"xxhash64(get(words, at + {k}))") for k in offsets}
    )

    hash_exprs, agg_exprs, blocks = {}, [], []
    for n in range(config.blocks + config.sparse_blocks):
        is_dense = n < config.blocks
        for k in offsets:
            is_sampled = (
                "true"
                if is_dense
                else f"(shiftright(hash_{k}, {8 * (n - config.blocks)}) & 255) < voting"
            )
            hash_exprs[f"ballot_{n}_{k}"] = expr(
                f"if(at + {k} < size AND {is_sampled}, xxhash64(hash_{k}, {n}), 0)"
            )
        counters = _WIDE if is_dense else _NARROW
        sums = counters.tallies([f"ballot_{n}_{k}" for k in offsets], config.block_bits)
        count_cols = [f"tally_{n}_{i}" for i in range(len(sums))]
        agg_exprs += [total.alias(name) for total, name in zip(sums, count_cols)]
        blocks.append(
            counters.majority(
                count_cols, 1 if is_dense else config.sparse_voters * 2 / 3
            )
        )

    chunk_id = expr(f"at div {_WIDE.capacity - _WIDE.capacity % _WORDS_PER_ROW}").alias(
        "stretch"
    )
    bit_counts = rows.withColumns(hash_exprs).groupBy("item", chunk_id).agg(*agg_exprs)
    # Each group has one row. Aggregating makes codegen emit a separate method per block, small enough for the JIT.
    return (
        bit_counts.groupBy("item", "stretch")
        .agg(array(*map(F.max, blocks)).alias("blocks"))
        .drop("stretch")
    )


def is_edit_similar(a: Column, b: Column, min_similarity: float) -> Column:
    """Check whether two strings, encoded as one character per word, meet the edit similarity threshold.

    Edit distance takes quadratic time, so linear-time bounds are checked first. Chunk-wise comparison gives an
    upper bound. For a lower bound, each occurrence of a word missing from the other line costs one edit. Long
    lines also try larger chunks and a trigram bound: one edit changes at most three word trigrams.
    """
    max_length = greatest(length(a), length(b))
    max_edits = floor(max_length * (1 - min_similarity) + 1e-9).cast("int")

    def has_too_few_matches(line: Column, other: Column) -> Column:
        unmatched = call_function("translate", line, other, lit(""))
        return length(line) - length(unmatched) < max_length - max_edits

    def is_similar_by_chunk(chunk_size: int) -> Column:
        def edit_distance(x: Column, y: Column) -> Column:
            return when(x == y, 0).otherwise(
                levenshtein(concat_ws("", x), concat_ws("", y))
            )

        chunks = (
            regexp_extract_all(line, lit(f".{{1,{chunk_size}}}"), 0) for line in (a, b)
        )
        return (
            aggregate(
                zip_with(*chunks, edit_distance), lit(0), lambda acc, edits: acc + edits
            )
            <= max_edits
        )

    def extract_trigrams(line: Column) -> Column:
        return regexp_extract_all(line, lit("(?=(...))."), 1)

    fails_word_bound = has_too_few_matches(a, b) | has_too_few_matches(b, a)
    fails_trigram_bound = (
        size(array_except(extract_trigrams(a), extract_trigrams(b))) / 3 > max_edits
    )
    return coalesce(
        when(
            max_length > _SHORT_LINE_WORDS,
            when(is_similar_by_chunk(_PIECE_WORDS), True).when(fails_word_bound, False),
        ),
        when(
            max_length > _LONG_LINE_WORDS,
            when(fails_trigram_bound, False).when(
                is_similar_by_chunk(_LONG_LINE_WORDS), True
            ),
        ),
        call_function("levenshtein", a, b, max_edits) >= 0,
    )


def encode_words_as_symbols(line: Column) -> Column:
    """Hash each word of a normalised line to one of the 2^20 supplementary Unicode characters."""
    code_points = transform(
        split(line, " "), lambda word: xxhash64(word).bitwiseAND(0xFFFFF) + 0x10000
    )
    hex_codes = transform(
        code_points, lambda code_point: lpad(F.hex(code_point), 8, "0")
    )
    return decode(unhex(array_join(hex_codes, "")), "UTF-32")


def _join_remaining_lines(lines: Column, removed_indices: Column) -> Column:
    """Concatenate lines, skipping those at `removed_indices`, in time linear in the number of lines."""
    line_indices = sequence(lit(0), size(lines) - 1)
    removal_flags = map_from_arrays(
        removed_indices, array_repeat(lit(True), size(removed_indices))
    )
    remaining_lines = map_zip_with(
        map_from_arrays(line_indices, lines),
        removal_flags,
        lambda _, line, flag: when(flag.isNull(), line),
    )
    return array_join(map_values(remaining_lines), "\n")


def _find_lines_to_remove(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return a persisted table of the line indices (`lines`) to remove from each document."""
    with Scratch(docs.sparkSession, "lines") as scratch:
        raw_lines = (
            spread(docs)
            .select(*document_key(), "text")
            .select(
                "doc_id",
                "text_hash",
                posexplode(split(text_or_empty(), "\n")).alias("line_no", "raw"),
            )
        )
        normalised = (
            raw_lines.withColumn("line", normalise_line(col("raw")))
            .withColumn("item", xxhash64("line"))
            .drop("raw")
        )
        lines = scratch.table(normalised).where(col("item") != xxhash64(lit("")))
        components = _cluster_similar_lines(lines, config, scratch)

        position = struct(
            isnull("doc_id").alias("last"), "doc_id", "text_hash", "line_no"
        )
        occurrences = lines.select("item", position.alias("place"))
        variants = occurrences.groupBy("item").agg(
            F.min("place").alias("first"),
            F.count("*").alias("n"),
            collect_salt_bitmap("place"),
        )
        duplicate_variants = variants.join(components, "item", "left").where(
            "n > 1 OR component IS NOT NULL"
        )
        duplicate_variants = scratch.table(
            duplicate_variants.withColumn(
                "component", coalesce("component", "item")
            ).drop("n")
        )
        first_occurrences = with_group_aggregates(
            duplicate_variants, "component", "item", F.min("first").alias("winner")
        )
        candidates = prefilter_by_bitmap(occurrences, duplicate_variants, "item")
        duplicates = salted_join(
            candidates,
            first_occurrences.select("item", "winner", "salts"),
            "item",
            "place",
        )
        duplicates = duplicates.where(~col("place").eqNullSafe(col("winner"))).select(
            "place.*"
        )
        removed_indices = sort_array(collect_list("line_no")).alias("lines")
        return keep(
            duplicates.groupBy("doc_id", "text_hash").agg(removed_indices),
            "removed-lines",
        )


def _build_sketches(variants: DataFrame) -> DataFrame:
    """Build `(item, sketch)` from `(item, line)` rows. A sketch holds the word count and a bitmap of word hashes."""
    words = variants.select(
        "item", explode(split("line", " ")).alias("word")
    ).withColumn("word", F.hash("word"))
    long_idx = f"pmod(shiftright(word, 6), {_SKETCH_LONGS})"
    bitmap_aggs = (
        expr(f"bit_or(if({long_idx} = {n}, shiftleft(1L, word), 0))").alias(f"bits_{n}")
        for n in range(_SKETCH_LONGS)
    )
    return words.groupBy("item").agg(
        struct(F.count("*").cast("int").alias("size"), *bitmap_aggs).alias("sketch")
    )


def _might_be_similar(a: Column, b: Column, min_similarity: float) -> Column:
    """Check whether two sketches could meet `min_similarity`. A bit set in only one implies an unmatched word."""

    def max_matches(sketch: Column, other: Column) -> Column:
        unmatched_bits = (
            sketch[f"bits_{n}"].bitwiseAND(bitwise_not(other[f"bits_{n}"]))
            for n in range(_SKETCH_LONGS)
        )
        return sketch["size"] - sum(map(bit_count, unmatched_bits))

    required_matches = greatest(a["size"], b["size"]) * min_similarity - 1e-6
    return (max_matches(a, b) >= required_matches) & (
        max_matches(b, a) >= required_matches
    )


def _cluster_similar_lines(
    lines: DataFrame, config: SimHashConfig, scratch: Scratch
) -> DataFrame:
    """Return `(item, component)` for each distinct normalised line that has a near-duplicate."""

    def find_similar_pairs(tiles: DataFrame) -> DataFrame:
        passes_prefilter = _might_be_similar(
            col("a.sketch"), col("b.sketch"), config.min_similarity
        )
        is_candidate = (
            expr("a.rank < b.rank")
            & passes_prefilter
            & ~arrays_overlap("a.earlier", "b.earlier")
        )
        pairs = (
            tiles.where(col("left"))
            .alias("a")
            .join(tiles.where(col("right")).alias("b"), ["bucket", "tile"])
        )
        is_similar = is_edit_similar(
            col("a.content"), col("b.content"), config.min_similarity
        )
        edge_cols = col("a.node").alias("a"), col("b.node").alias("b")
        # A plain filter would push the edit distance into the join condition, preventing codegen for the join.
        compared_pairs = pairs.where(is_candidate).select(
            *edge_cols, explode(array(is_similar)).alias("similar")
        )
        return compared_pairs.where(col("similar")).drop("similar")

    def load_contents(candidates: DataFrame) -> DataFrame:
        return filter_by_keys(variants, candidates, "item").select(
            "item", encode_words_as_symbols(col("line")).alias("content")
        )

    prefix_keys = build_prefix_keys(lines, config.min_similarity, scratch)
    variants = scratch.table(
        filter_by_keys(lines, prefix_keys, "item")
        .select("item", "line")
        .dropDuplicates(["item"])
    )
    block_hashes = transform(
        "blocks", lambda block, n: when(block.isNotNull(), xxhash64(n, block))
    )
    simhash_keys = simhash(variants, config).select("item", block_hashes.alias("keys"))
    buckets = (
        prefix_keys.union(scratch.table(simhash_keys))
        .groupBy("item")
        .agg(flatten(collect_list("keys")).alias("buckets"))
    )
    items = scratch.table(_build_sketches(variants).join(buckets, "item")).withColumn(
        "load", lit(1 / _TILE_ROWS)
    )
    return find_linked_components(
        items,
        load_contents,
        find_similar_pairs,
        scratch,
        one_table=True,
        list_earlier=True,
    )
