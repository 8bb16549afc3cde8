"""Score documents with a Katz backoff language model trained on the corpus itself.

Every word and n-gram in the training documents is stored, in one partitioned table per order;
see `katz_tables`. Tables are built from the lowest order up. Scoring follows Katz's recursion in
the opposite direction: every token is looked up at the highest order, and only the misses apply
their backoff weight and fall back to the next lower order.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, explode, inline, lit

from meterlens.llm import arrays, katz_tables, vocabulary
from meterlens.llm.frames import Scratch, keep, write_table
from meterlens.llm.katz_tables import (
    LOG_FIXED_POINT_SCALE,
    MAX_DISCOUNTED_COUNT,
    Level,
    compute_backoff_weights,
    lookup_discounts,
    fixed_point_log10,
    good_turing_discounts,
)
from meterlens.llm.packets import (
    Columns,
    Exchange,
    RowExtractor,
    cells,
    sum_by_key,
    hashes_to_buckets,
    pack,
    row_hashes,
    run_starts,
    unpack,
    unpack_narrow,
)
from meterlens.llm.vocabulary import WordCounts, block_ngrams, repeat_per_token

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1


@dataclass(frozen=True)
class KatzConfig:
    """Model order, plus sizing options that bound memory and disk usage without affecting scores."""

    order: int = 3
    shard_tokens: int = 750_000
    block_bytes: int = vocabulary.BLOCK_BYTES
    waves: int = 3
    fan_out: int = 1024


@dataclass
class KatzModel:
    """A persisted model: the vocabulary with word counts, and one n-gram table per order from 2 up."""

    words: DataFrame
    unigrams: WordCounts
    settings: KatzConfig
    tables: dict[int, DataFrame] = field(default_factory=dict)
    levels: dict[int, Level] = field(default_factory=dict)

    def add(self, order: int, table: DataFrame) -> None:
        """Register the persisted n-gram table for one order and collect its metadata."""
        self.tables[order], self.levels[order] = table, Level.of(table)

    def exchange(
        self, order: int, num_slots: int, partitioner: Callable[[Columns], np.ndarray]
    ) -> Exchange:
        """Create an exchange to shuffle n-grams. Bigrams take far less space than higher orders, so they use one wave."""
        return Exchange(
            order,
            num_slots,
            partitioner,
            self.settings.waves if order > 2 else 1,
            self.settings.fan_out,
        )


def fit_and_score(
    docs: DataFrame,
    is_train: Column,
    config: KatzConfig = KatzConfig(),
    model_dir: str | None = None,
) -> DataFrame:
    """Fit on documents where `is_train` is true and score all documents. Save the model to a new `model_dir`, if given.

    Text is split on ASCII whitespace, with A to Z lowercased and one end token appended. The result
    has one row per input row and only these columns: `doc_id`, `trained`, `n_tokens`, `n_known` (tokens
    seen in training), `train_tokens`, `base_score` (log10 probability under the smoothed unigram baseline)
    and `score` (under the model). All out-of-vocabulary words map to a single unknown token, so
    interpret `score` together with `n_known`.

    Null or empty text yields only the end token. Duplicate rows are counted each time they occur, and
    IDs, including nulls, are passed through. With no training documents, every score is 0.
    """
    spark = docs.sparkSession
    with Scratch(spark, "katz") as scratch:
        model_dir = model_dir or scratch.path()
        with Scratch(spark, "katz-words") as vocab_scratch:
            blocks = vocab_scratch.table(
                vocabulary.build_word_blocks(docs, is_train, config.block_bytes)
            )
            word_counts = vocab_scratch.table(vocabulary.count_words(blocks))
            words = write_table(
                vocabulary.assign_word_ids(word_counts), f"{model_dir}/order-1"
            )
            encoded = scratch.table(vocabulary.encode_blocks(blocks, words))
        model = KatzModel(words, vocabulary.collect_word_counts(words), config)
        for order in range(2, config.order + 1):
            model.add(
                order,
                _fit_ngram_order(encoded, model, order, f"{model_dir}/order-{order}"),
            )
        return _score_blocks(encoded, model, scratch)


def load_model(
    spark: SparkSession, model_dir: str, config: KatzConfig = KatzConfig()
) -> KatzModel:
    """Load a model saved by `fit_and_score`, up to the order in `config`."""
    words = spark.read.parquet(f"{model_dir}/order-1")
    model = KatzModel(words, vocabulary.collect_word_counts(words), config)
    for order in range(2, config.order + 1):
        reader = spark.read.schema(katz_tables.SHARD_SCHEMA).option(
            "recursiveFileLookup", True
        )
        model.add(order, reader.parquet(f"{model_dir}/order-{order}"))
    return model


def score_documents(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Score documents with a fitted model. The output schema matches `fit_and_score`."""
    with Scratch(docs.sparkSession, "katz") as scratch:
        blocks = scratch.table(
            vocabulary.build_word_blocks(docs, lit(False), model.settings.block_bytes)
        )
        return _score_blocks(
            scratch.table(vocabulary.encode_blocks(blocks, model.words)), model, scratch
        )


def _unigram_distribution(unigrams: WordCounts) -> tuple[np.ndarray, int, int]:
    """Return the unigram discounts, the denominator, and the log probability reserved for the unknown token."""
    discounts = good_turing_discounts(
        np.bincount(
            np.minimum(unigrams.counts, MAX_DISCOUNTED_COUNT + 2), unigrams.words
        )
    )
    discount_sum = lookup_discounts(unigrams.counts, discounts) @ unigrams.words
    total, unknown_log_prob = compute_backoff_weights(
        np.int64(unigrams.tokens), discount_sum, np.float64(0)
    )
    return discounts, int(total), int(unknown_log_prob)


def _shard_count(model: KatzModel) -> int:
    parallelism = model.words.sparkSession.sparkContext.defaultParallelism
    return max(
        parallelism * model.settings.waves,
        math.ceil(model.unigrams.tokens / model.settings.shard_tokens),
    )


def _count_ngrams(
    encoded: DataFrame, model: KatzModel, order: int, output_dir: str
) -> DataFrame:
    """Count n-grams co-partitioned with their suffixes, looking up each suffix's count and denominator in the same pass.

    The packed `rows` layout is: suffix, first word, suffix count, suffix denominator, n-gram count.
    """
    unigrams = model.unigrams
    lower_level = model.levels.get(order - 1)
    num_shards = _shard_count(model)
    _, unigram_total, _ = _unigram_distribution(unigrams)

    def extract_rows(block: dict[str, pa.Scalar]) -> Columns:
        train_mask = repeat_per_token(block, "train")
        first_word, *suffix = (
            column[train_mask] for column in block_ngrams(block, order)
        )
        return [*suffix, first_word, np.ones_like(first_word, np.int8)]

    def finalize_counts(rows: np.ndarray, shard: dict) -> dict:
        counts = rows[-1]
        if lower_level:
            suffix_stats = lower_level.look_up(shard, rows[:-2])[:2]
        else:
            suffix_stats = unigrams.of(rows[0]), np.full_like(counts, unigram_total)
        counts_of_counts = np.bincount(
            np.minimum(counts, MAX_DISCOUNTED_COUNT + 2),
            minlength=MAX_DISCOUNTED_COUNT + 3,
        )
        return {
            "rows": pack([*rows[:-1], *suffix_stats, counts]),
            "frequencies": counts_of_counts,
        }

    if lower_level:
        exchange = model.exchange(
            order,
            lower_level.slots,
            lambda rows: lower_level.slot_of(rows[:-2], rows[-2]),
        )
    else:
        exchange = model.exchange(
            order,
            num_shards,
            lambda rows: hashes_to_buckets(row_hashes(rows[:-1]), num_shards),
        )
    blocks = encoded.select("tokens", "lengths", "train")
    lower_shards = lower_level and lower_level.in_slots(model.tables[order - 1])
    count_exchange = replace(exchange, combine_early=True)
    return count_exchange.run(
        blocks,
        extract_rows,
        finalize_counts,
        "rows binary, frequencies array<long>",
        output_dir,
        lower_shards,
    )


def _fit_ngram_order(
    encoded: DataFrame, model: KatzModel, order: int, output_dir: str
) -> DataFrame:
    """Count the n-grams of one order, repartition them by context, and write them with their backoff weights."""
    num_shards = _shard_count(model)
    # At most four contexts per shard can exceed this count.
    skew_threshold = model.unigrams.tokens / num_shards / 4
    if order == 2:
        lower_discounts = _unigram_distribution(model.unigrams)[0]
        frequent_word_ids = vocabulary.FIRST_WORD + np.arange(
            model.unigrams.words[model.unigrams.counts > skew_threshold].sum()
        )
        frequent_hashes = row_hashes(frequent_word_ids[None])
    else:
        lower_discounts = model.levels[order - 1].discounts
        frequent_hashes = (
            model.tables[order - 1].select(explode("frequent")).toArrow()[0].to_numpy()
        )
    skewed_contexts = np.sort(
        np.append(
            frequent_hashes, row_hashes(np.full((order - 1, 1), vocabulary.BEGIN))
        )
    )

    def extract_rows(record: dict[str, pa.Scalar]) -> Columns:
        *suffix, first_word, lower_counts, lower_totals, counts = unpack_narrow(
            record["rows"].as_py()
        )
        return [first_word, *suffix, lower_counts, lower_totals, counts]

    def build_shard(rows: np.ndarray, slot: dict) -> dict:
        ngrams, (lower_counts, lower_totals, counts) = rows[:order], rows[order:]
        context_starts = run_starts(ngrams[:-1])
        lower_probs = (
            lower_counts - lookup_discounts(lower_counts, lower_discounts)
        ) / lower_totals
        context_sums = [
            np.add.reduceat(values, context_starts)
            for values in (counts, lookup_discounts(counts, discounts), lower_probs)
        ]
        context_hashes = row_hashes(ngrams[:-1, context_starts])
        skewed_idx, _ = katz_tables.find_with_prefilter(skewed_contexts, context_hashes)
        return {
            "shard": slot["slot"],
            "grams": pack([*ngrams, counts]),
            "contexts": pack(compute_backoff_weights(*context_sums)),
            "tokens": counts.sum(),
            "frequent": row_hashes(ngrams[:, counts > skew_threshold]),
            "spread": list(
                zip(
                    *(
                        values[skewed_idx].tolist()
                        for values in (context_hashes, *context_sums)
                    )
                )
            ),
            "shards": num_shards,
            "discounts": discounts,
        }

    with Scratch(encoded.sparkSession, "katz-counts") as scratch:
        ngram_counts = _count_ngrams(encoded, model, order, scratch.path())
        counts_of_counts = ngram_counts.agg(
            *(
                F.sum(col("frequencies")[count])
                for count in range(MAX_DISCOUNTED_COUNT + 2)
            )
        ).first()
        discounts = good_turing_discounts([n or 0 for n in counts_of_counts])
        exchange = model.exchange(
            order,
            num_shards,
            lambda rows: katz_tables.assign_shards(
                rows[:order], num_shards, skewed_contexts
            ),
        )
        return exchange.run(
            ngram_counts.select("rows"),
            extract_rows,
            build_shard,
            katz_tables.SHARD_SCHEMA,
            output_dir,
        )


def _log_probabilities(
    tokens: DataFrame,
    extract_rows: RowExtractor,
    model: KatzModel,
    order: int,
    scratch: Scratch,
) -> DataFrame:
    """Score (n-gram, document, occurrences) rows and return packed partial `sums` of (document, log probability)."""
    if order == 1:
        return scratch.table(
            _unigram_log_probabilities(tokens, extract_rows, model.unigrams)
        )
    level = model.levels[order]

    def score_ngrams(rows: np.ndarray, shard: dict) -> dict:
        counts, totals, backoffs = level.look_up(shard, rows[:order])
        (doc_numbers, occurrences), seen = rows[order:], counts > 0
        log_probs = backoffs * occurrences
        log_probs[seen] = fixed_point_log10(
            (counts - lookup_discounts(counts, level.discounts))[seen] / totals[seen],
            occurrences[seen],
        )
        return {
            "sums": pack(sum_by_key([doc_numbers, log_probs], 1)),
            "unseen": pack(rows[1:].compress(~seen, axis=1)),
        }

    exchange = model.exchange(
        order, level.slots, lambda rows: level.slot_of(rows[:order], rows[order])
    )
    shard_replicas = level.in_slots(model.tables[order])
    scored = exchange.run(
        tokens,
        extract_rows,
        score_ngrams,
        "sums binary, unseen binary",
        scratch.path(),
        shard_replicas,
    )
    unseen = scored.select("unseen")
    lower_order_sums = _log_probabilities(
        unseen, lambda row: unpack(row["unseen"].as_py()), model, order - 1, scratch
    )
    return scored.select("sums").unionByName(lower_order_sums)


def _unigram_log_probabilities(
    tokens: DataFrame, extract_rows: RowExtractor, unigrams: WordCounts
) -> DataFrame:
    discounts, total, unknown_log_prob = _unigram_distribution(unigrams)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word_ids, doc_numbers, occurrences in map(extract_rows, cells(batches)):
            counts = np.maximum(unigrams.of(word_ids), 1)
            known_log_probs = fixed_point_log10(
                (counts - lookup_discounts(counts, discounts)) / total
            )
            log_probs = np.where(
                word_ids == vocabulary.UNKNOWN, unknown_log_prob, known_log_probs
            )
            yield pa.record_batch(
                {"sums": [pack(sum_by_key([doc_numbers, log_probs * occurrences], 1))]}
            )

    return tokens.mapInArrow(score_batches, "sums binary")


def _score_blocks(encoded: DataFrame, model: KatzModel, scratch: Scratch) -> DataFrame:
    order = model.settings.order
    unigrams = model.unigrams

    def extract_rows(block: dict[str, pa.Scalar]) -> Columns:
        doc_numbers = repeat_per_token(block, "numbers")
        return [
            *block_ngrams(block, order),
            doc_numbers,
            np.ones_like(doc_numbers, np.int8),
        ]

    def compute_doc_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        denominator = unigrams.tokens + BASE_SMOOTHING * (unigrams.words.sum() + 1)
        for block in cells(batches):
            counts = unigrams.of(unpack(block["tokens"].as_py())[0])
            offsets = arrays.lengths_to_offsets(block["lengths"].values.to_numpy())
            yield pa.record_batch(
                {
                    "number": block["numbers"].values,
                    "doc_id": block["doc_ids"].values,
                    "trained": block["train"].values,
                    "n_tokens": block["lengths"].values,
                    "n_known": arrays.segment_sums(counts > 0, offsets),
                    "train_tokens": np.full(len(offsets) - 1, unigrams.tokens),
                    "base_score": np.add.reduceat(
                        np.log10((counts + BASE_SMOOTHING) / denominator), offsets[:-1]
                    ),
                }
            )

    partial_sums = _log_probabilities(
        encoded.select("tokens", "lengths", "numbers"),
        extract_rows,
        model,
        order,
        scratch,
    )
    num_slots = max(1, encoded.count())
    totals = Exchange(
        1,
        num_slots,
        lambda rows: hashes_to_buckets(row_hashes(rows[:1]), num_slots),
        1,
        model.settings.fan_out,
    ).run(
        partial_sums,
        lambda row: unpack(row["sums"].as_py()),
        lambda rows, _: {"number": rows[0], "score": rows[1] / LOG_FIXED_POINT_SCALE},
        "number array<long>, score array<double>",
        scratch.path(),
    )
    id_type = encoded.schema["doc_ids"].dataType.elementType.simpleString()
    doc_stats = encoded.mapInArrow(
        compute_doc_stats,
        f"number long, doc_id {id_type}, trained boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double",
    )
    scores = totals.select(inline(arrays_zip("number", "score")))
    return keep(doc_stats.join(scores, "number").drop("number"), "katz-scores")
