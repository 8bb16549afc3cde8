"""Find benchmark passages in a training corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every window of `span_words` words contains several k-grams, and its fingerprint is their minimum
hash. A window has the same fingerprint wherever it occurs, so joining documents and benchmark items
on fingerprints cannot miss a shared span of that length. Adjacent windows usually share a fingerprint,
so only a few fingerprints per ten words are kept. Each hit is expanded to the surrounding windows,
which are compared exactly, and the matching windows are merged into maximal spans.

Only DataFrame functions are used. The corpus is scanned in place; only the words around hits are shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from meterlens.llm.frames import (
    Scratch,
    document_key,
    join_documents,
    keep,
    temp_column_name,
    spread,
    text_or_empty,
)
from meterlens.llm.joins import prefilter_by_bitmap

# A word is a run of digits, letters and non-ASCII characters. Only A to Z are lower-cased.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPANS_TYPE = "array<struct<start: int, end: int>>"

SPAN_WORDS = 10
GRAM_WORDS = 5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    span_words: int = SPAN_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Annotate each document with the overlap between its full text and the benchmark items `(item_id, text)`.

    A window is `span_words` consecutive words of an item, or all words of a shorter item. The new
    columns are `n_words`, `hit_spans` (maximal ranges of word positions covered by matching
    windows, end exclusive), `n_hit` (number of words in those spans), `item_ids` (sorted) and `contaminated`.

    Null and empty texts have no words, in both documents and items. An item with a null id produces hits
    but is not listed; duplicate items count once. Rows with null or duplicate ids are each matched on their own text.
    """
    match_col = temp_column_name()
    matches = _find_benchmark_matches(docs, benchmark, span_words, gram_words)
    n_words = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    joined = join_documents(
        spread(docs).withColumn("n_words", n_words), matches, "left", match_col
    )
    hit = col(match_col)
    empty_item_ids = array().cast(matches.schema["item_ids"].dataType)
    return joined.withColumns(
        {
            "hit_spans": coalesce(hit["spans"], array().cast(_SPANS_TYPE)),
            "n_hit": coalesce(hit["n_hit"], lit(0)),
            "item_ids": coalesce(hit["item_ids"], empty_item_ids),
            "contaminated": hit.isNotNull(),
        }
    ).drop(match_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    span_words: int = SPAN_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return the rows that `find_contamination` would not flag, unchanged."""
    return join_documents(
        docs,
        _find_benchmark_matches(docs, benchmark, span_words, gram_words),
        "left_anti",
    )


def winnow(texts: DataFrame, span_words: int, gram_words: int) -> DataFrame:
    """Return one row per selected k-gram of `words`, with its `fingerprint` and the `first` window that selects it.

    Ties go to the rightmost hash, so a k-gram is selected by consecutive windows that all contain it.
    """
    grams_in_window = span_words - gram_words + 1
    hashes = transform(
        sequence(lit(1), greatest(size("words") - gram_words + 1, lit(1))),
        lambda pos: xxhash64(F.slice("words", pos, gram_words)),
    )
    last_window = size("words") - span_words
    windows = texts.withColumn("hashes", hashes).withColumn(
        "first", explode(when(last_window >= 0, sequence(lit(0), last_window)))
    )

    def get_hash(offset: int) -> Column:
        return get("hashes", col("first") + offset)

    max_long = lit((1 << 63) - 1)
    overlap_min = least(max_long, max_long, *map(get_hash, range(grams_in_window - 1)))
    outgoing_hash = get_hash(-1)
    incoming_hash = get_hash(grams_in_window - 1)
    is_new_selection = (col("first") == 0) | (
        least(outgoing_hash, incoming_hash) <= overlap_min
    )
    return (
        windows.where(is_new_selection)
        .withColumn("fingerprint", least(overlap_min, incoming_hash))
        .drop("hashes")
    )


def _words() -> Column:
    lowercased = translate(text_or_empty(), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words")


def _window_text(start: Column | str, length: Column | str | int) -> Column:
    return array_join(F.slice("words", col(start) + 1, length), " ")


def _expand_to_windows(
    fingerprints: DataFrame, span_words: int, gram_words: int
) -> DataFrame:
    """Expand each selected k-gram into the windows that may have selected it, as `start`, `length` and `window`."""
    last_start = least(
        col("first") + span_words - gram_words, size("words") - span_words
    )
    return (
        fingerprints.withColumn("start", explode(sequence("first", last_start)))
        .withColumns(
            {"length": lit(span_words), "window": _window_text("start", span_words)}
        )
        .drop("words", "first")
    )


def _enumerate_short_ngrams(texts: DataFrame, lengths: Column) -> DataFrame:
    """Return every n-gram of the given lengths. These are too short to winnow, so each is hashed whole."""
    last_start = size("words") - col("length")
    return (
        texts.withColumn("length", explode(lengths))
        .withColumn(
            "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
        )
        .withColumn("window", _window_text("start", "length"))
        .withColumn("fingerprint", xxhash64("window"))
        .drop("words")
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, span_words: int, gram_words: int
) -> DataFrame:
    """Return a materialised table of the spans, matched word count and item ids of each contaminated document."""
    if not 1 <= gram_words <= span_words:
        raise ValueError("gram_words must lie between 1 and span_words")
    with Scratch(docs.sparkSession, "winnowing") as scratch:
        texts = spread(docs).select(*document_key(), _words())
        items = benchmark.select("item_id", _words())
        short_windows = _enumerate_short_ngrams(
            items.where(size("words").between(1, span_words - 1)), array(size("words"))
        )
        full_windows = _expand_to_windows(
            winnow(items, span_words, gram_words), span_words, gram_words
        )
        item_windows = scratch.table(
            full_windows.unionByName(short_windows).drop("start").distinct()
        )

        fingerprints = prefilter_by_bitmap(
            winnow(texts, span_words, gram_words), item_windows, "fingerprint"
        )
        candidates = [_expand_to_windows(fingerprints, span_words, gram_words)]
        short_lengths = (
            item_windows.where(col("length") < span_words)
            .agg(collect_set("length"))
            .first()[0]
        )
        if short_lengths:
            candidates.append(
                prefilter_by_bitmap(
                    _enumerate_short_ngrams(texts, lit(short_lengths)),
                    item_windows,
                    "fingerprint",
                )
            )
        matches = reduce(DataFrame.unionByName, candidates).join(
            item_windows, ["fingerprint", "length", "window"]
        )
        return keep(_merge_windows(matches), "contaminated")


def _merge_windows(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into maximal spans and collect the matched item ids."""
    words = matches.withColumn(
        "word", explode(sequence("start", col("start") + col("length") - 1))
    )
    by_document = words.groupBy("doc_id", "text_hash").agg(
        sort_array(collect_set("word")).alias("hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )

    def find_boundaries(direction: int) -> Column:
        return F.filter(
            "hit", lambda pos, i: ~get("hit", i + direction).eqNullSafe(pos + direction)
        )

    spans = zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
    return by_document.withColumns(
        {"spans": spans, "n_hit": size("hit").cast("long")}
    ).drop("hit")
