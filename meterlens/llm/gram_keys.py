"""Build blocking keys such that any two lines with a given edit similarity share at least one.

A line is treated as circular, with one n-gram per word: that word and the next three. One edit changes at most
four n-grams, so at a similarity of 0.8 each line shares at least a fifth of its n-grams with the other. Under a
global n-gram ordering, the first shared one is therefore within the first four fifths of both, plus one
(the prefix filter; Chaudhuri, Ganti and Kaushik, 2006). Rare n-grams sort first, which keeps buckets small
and leaves most lines without any key. Hash collisions can only add candidates. Without wraparound, the n-grams
at the ends would be shorter, and would bucket together all short lines with the same beginning or ending.

In a larger corpus, more n-grams repeat by chance and more lines pass the prefix filter, so positions are used
too (Xiao, Wang and Lin, 2008): the edits must cover every n-gram that occurs in only one line. If those are
scattered, this takes more edits than the line is allowed as the longer of a pair.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    bit_xor,
    bool_or,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    floor,
    get,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from meterlens.llm.frames import Scratch
from meterlens.llm.joins import prefilter_by_bitmap, salted_join, collect_salt_bitmap

# N-grams are counted in this many passes, so that only one subset is shuffled at a time. Must be a power of two.
_NUM_PASSES = 4
# These low bits of an n-gram's 64-bit hash are reserved for its position in the line.
_POSITION_MASK = (1 << 16) - 1
# An n-gram is frequent if it reaches this count in a one-in-N sample of lines. All others are counted exactly.
_LEAST_PROBED, _PROBE_ONE_IN = 4, 64
_MAX_FREQUENT_NGRAMS = 20_000
# A key stores the n-gram's quantised count above this many bits, which are also enough for any serial number.
_KEY_HASH_BITS = 55


def build_prefix_keys(
    lines: DataFrame, min_similarity: float, scratch: Scratch
) -> DataFrame:
    """Materialise `(item, keys)` for `(item, line)` rows, which may repeat. Omitted lines have no near-duplicate."""
    # Low similarity thresholds need shorter n-grams, or the allowed edits could change all of them.
    ngram_size = max(
        (n for n in (2, 3, 4) if n * (1 - min_similarity) < 1 - 1e-6), default=1
    )
    min_overlap = ceil(col("size") * (1 - ngram_size * (1 - min_similarity)) - 1e-6)
    word_hashes = transform(
        split("line", " "), lambda word: shiftright(xxhash64(word), 48).cast("short")
    )
    allows_an_edit = (col("size") + 1) * (1 - min_similarity) + 1e-9 >= 1

    with Scratch(lines.sparkSession, "grams") as local_scratch:
        encoded = lines.select("item", word_hashes.alias("words")).distinct()
        # Serial numbers compress well in a shuffle, unlike the hashes that identify the items.
        numbered = encoded.withColumns(
            {"serial": monotonically_increasing_id(), "size": size("words")}
        )
        circular_lines = numbered.withColumn(
            "ring", concat("words", F.slice("words", 1, ngram_size - 1))
        ).drop("words")
        variants = local_scratch.table(circular_lines).where(allows_an_edit)
        shared_ngrams = _find_shared_ngrams(variants, ngram_size, local_scratch)
        thresholds = variants.select(
            "serial", "item", "size", greatest(min_overlap, lit(1)).alias("needed")
        )
        # N-grams unique to one line occupy the start of its prefix and produce no candidates.
        prefix_lengths = (
            shared_ngrams.groupBy("serial")
            .count()
            .join(thresholds, "serial")
            .where("count >= needed")
        )
        prefix_lengths = local_scratch.table(
            prefix_lengths.selectExpr(
                "serial", "item", "size", "int(count - needed + 1) AS length"
            )
        )
        aggregates = sort_array(collect_list("key")).alias("keys"), collect_list(
            "at"
        ).alias("shared")
        # A line's n-grams span many partitions, so partial aggregation before the shuffle would only add a sort.
        candidate_ngrams = prefilter_by_bitmap(
            shared_ngrams, prefix_lengths, "serial"
        ).repartition("serial")
        by_line = (
            candidate_ngrams.groupBy("serial")
            .agg(*aggregates)
            .join(prefix_lengths, "serial")
        )
        positions_overflow = col("size") > _POSITION_MASK
        can_be_longer = positions_overflow | _can_be_longer_in_pair(
            col("size"), col("shared"), ngram_size, min_similarity
        )
        keys = array_distinct(F.slice("keys", 1, "length"))
        prefixes = scratch.table(
            by_line.select("item", keys.alias("keys"), can_be_longer.alias("may_lead"))
        )
    return scratch.table(_drop_redundant_buckets(prefixes))


def _can_be_longer_in_pair(
    n_words: Column, shared_positions: Column, ngram_size: int, min_similarity: float
) -> Column:
    """Check whether a line's edit budget as the longer of a pair can cover all n-grams outside `shared_positions`."""
    max_edits = floor(n_words * (1 - min_similarity) + 1e-6)
    # Edits at either end affect the wraparound n-grams, so those are checked by count only, not by position.
    unshared_positions = array_except(
        sequence(lit(0), n_words - ngram_size), shared_positions
    )
    return (n_words - size(shared_positions) <= ngram_size * max_edits) & (
        _min_edits_to_cover(unshared_positions, ngram_size) <= max_edits
    )


def _min_edits_to_cover(positions: Column, ngram_size: int) -> Column:
    """Count the fewest edits that cover the n-grams at ascending `positions`; each covers `ngram_size` in a row."""

    def make_state(edits: Column, covered_end: Column) -> Column:
        return struct(edits.alias("edits"), covered_end.alias("beyond"))

    def update_state(acc: Column, pos: Column) -> Column:
        return when(pos < acc["beyond"], acc).otherwise(
            make_state(acc["edits"] + 1, pos + ngram_size)
        )

    return F.aggregate(positions, make_state(lit(0), lit(0)), update_state)["edits"]


def _extract_ngrams(variants: DataFrame, ngram_size: int) -> DataFrame:
    """Return `(serial, at, gram, wave)` for each word of each line. `gram` hashes the n-gram's 16-bit word hashes."""
    exploded = variants.select(
        "serial", "size", "ring", posexplode("ring").alias("at", "word")
    ).where("at < size")
    words = [
        col("word"),
        *(get("ring", col("at") + offset) for offset in range(1, ngram_size)),
    ]
    shifted_hashes = (
        shiftleft(word.cast("long").bitwiseAND(0xFFFF), 16 * i)
        for i, word in enumerate(words)
    )
    pass_id = words[0].bitwiseXOR(shiftright(words[-1], 8)).bitwiseAND(_NUM_PASSES - 1)
    ngram_hash = xxhash64(
        reduce(lambda a, b: a.bitwiseOR(b), shifted_hashes)
    ).bitwiseAND(~_POSITION_MASK)
    return exploded.select(
        "serial", "at", ngram_hash.alias("gram"), pass_id.alias("wave")
    )


def _quantise_count(count: Column) -> Column:
    """Quantise a count on a log scale into the high bits of a key, so that rare n-grams sort first."""
    return shiftleft(floor(4 * log2(count)), _KEY_HASH_BITS)


def _find_frequent_ngrams(variants: DataFrame, ngram_size: int) -> DataFrame:
    """Return `(gram, estimate)` with quantised counts for a bounded set of the top n-grams, all of which repeat."""
    sample = variants.where(pmod(xxhash64("item"), lit(_PROBE_ONE_IN)) == 0)
    counts = (
        _extract_ngrams(sample, ngram_size)
        .groupBy("gram")
        .count()
        .where(col("count") >= _LEAST_PROBED)
    )
    top_ngrams = counts.orderBy(desc("count"), "gram").limit(_MAX_FREQUENT_NGRAMS)
    return top_ngrams.select(
        "gram", _quantise_count(col("count") * _PROBE_ONE_IN).alias("estimate")
    )


def _find_shared_ngrams(
    variants: DataFrame, ngram_size: int, scratch: Scratch
) -> DataFrame:
    """Return `(serial, at, key)` for each occurrence of an n-gram shared between lines.

    A key is the quantised count followed by a hash of the lines that contain the n-gram. N-grams that occur
    in the same lines therefore share a bucket, and near-duplicates get a few keys instead of one per word.

    Each occurrence is shuffled once. Frequent n-grams would cause skew, so they are salted, and their keys
    use the n-gram's own hash and an estimated count. The count only orders the n-grams, and the prefix filter
    has no false negatives under any ordering.
    """
    frequent_ngrams = broadcast(
        scratch.table(_find_frequent_ngrams(variants, ngram_size))
    )
    # A single long sorts fastest, so the per-line salt for frequent n-grams is XORed in and later XORed back out.
    owner = col("owner")
    serial_mask = (1 << _KEY_HASH_BITS) - 1
    is_frequent = owner > serial_mask
    salt = when(is_frequent, xxhash64(owner).bitwiseAND(~_POSITION_MASK)).otherwise(0)
    packed = (
        col("gram").bitwiseXOR(salt).bitwiseOR(col("at").bitwiseAND(_POSITION_MASK))
    )
    partition_key = col("packed").bitwiseAND(~_POSITION_MASK)
    position = col("packed").bitwiseAND(_POSITION_MASK).cast("int")
    aggregates = {
        "n": F.count("*"),
        "low": F.min(owner),
        "high": F.max(owner),
        "mixed": bit_xor(owner),
    }
    window_stats = {
        column: aggregate.over(Window.partitionBy("slot"))
        for column, aggregate in aggregates.items()
    }
    quantised_count = when(is_frequent, owner.bitwiseAND(~serial_mask)).otherwise(
        _quantise_count(col("n"))
    )
    bucket_hash = when(is_frequent, partition_key.bitwiseXOR(salt)).otherwise(
        xxhash64(*aggregates)
    )
    key = quantised_count.bitwiseOR(
        shiftrightunsigned(bucket_hash, 64 - _KEY_HASH_BITS)
    )
    output_cols = (
        owner.bitwiseAND(serial_mask).alias("serial"),
        position.alias("at"),
        key.alias("key"),
    )
    pass_results = []
    for pass_id in range(_NUM_PASSES):
        ngrams = (
            _extract_ngrams(variants, ngram_size)
            .where(col("wave") == pass_id)
            .join(frequent_ngrams, "gram", "left")
        )
        with_owner = ngrams.withColumn("owner", expr("serial | coalesce(estimate, 0)"))
        partitioned = with_owner.select(packed.alias("packed"), owner).repartition(
            partition_key
        )
        shared_ngrams = (
            partitioned.withColumn("slot", partition_key)
            .withColumns(window_stats)
            .where(expr("low < high") | is_frequent)
        )
        pass_results.append(scratch.table(shared_ngrams.select(*output_cols)))
    return reduce(DataFrame.unionByName, pass_results)


def _drop_redundant_buckets(prefixes: DataFrame) -> DataFrame:
    """Drop single-line keys, and keys always preceded by the same key, whose bucket already covers their pairs.

    A key is also dropped if none of its lines has `may_lead` set, i.e. can be the longer of a similar pair.
    """
    item_keys = prefixes.select("*", posexplode("keys").alias("at", "key"))
    item_keys = item_keys.select(
        "item",
        "key",
        "may_lead",
        expr("coalesce(get(keys, at - 1), key)").alias("before"),
    )
    aggregates = (
        F.count("*").alias("n"),
        F.min("before").alias("low"),
        F.max("before").alias("high"),
        collect_salt_bitmap("item"),
    )
    buckets = item_keys.groupBy("key").agg(
        *aggregates, bool_or("may_lead").alias("led")
    )
    required_buckets = buckets.where("led AND n > 1 AND (low != high OR low = key)")
    required_keys = salted_join(
        item_keys.select("item", "key"), required_buckets, "key", "item"
    )
    return required_keys.groupBy("item").agg(collect_list("key").alias("keys"))
