"""Score documents for toxicity with a convolutional classifier and filter them by per-language thresholds.

The classifier is trained on a bounded sample of the labelled documents. Scoring and calibration use
all documents and all labels. A score depends only on the text, and texts are never shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from meterlens.llm import arrays
from meterlens.llm.frames import Scratch, keep, temp_column_name, spread, text_or_empty
from meterlens.llm.text_cnn import TextCnn, TrainingConfig, train_cnn

EXAMPLES_PER_LABEL = 5_000
SAMPLE_BYTES = 48 << 20
DEFAULT_THRESHOLD = 0.5
# Candidate thresholds are multiples of 1 / _BINS.
_BINS = 100
_SLICE_BYTES = 1 << 20


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = EXAMPLES_PER_LABEL,
    sample_bytes: int = SAMPLE_BYTES,
    config: TrainingConfig = TrainingConfig(),
) -> TextCnn:
    """Train on up to `examples_per_label` full texts per class, capped at `sample_bytes` in total.

    Sampling is by id hash, so it does not depend on partitioning. Rows of `labels` (doc_id, toxic) that
    contain a null are ignored, and a document with multiple labels is toxic if any of them is toxic.
    """
    doc_labels = _aggregate_labels(labels)
    toxic, clean = (
        doc_labels.where(cond).orderBy(xxhash64("doc_id")).limit(examples_per_label)
        for cond in ("toxic", "NOT toxic")
    )
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        pool = docs.select("doc_id", text_or_empty().alias("text")).join(
            broadcast(toxic.union(clean)), "doc_id"
        )
        pool = scratch.table(
            pool.select(
                xxhash64("text", "doc_id").alias("turn"), "text", "toxic"
            ).distinct()
        )
        sizes = pool.select("turn", octet_length("text").alias("size")).where(
            col("size") <= sample_bytes
        )
        sizes = sizes.orderBy("turn").limit(2 * examples_per_label).toArrow()
        sample_keys = sizes.filter(
            np.cumsum(sizes["size"].to_numpy(), dtype=np.int64) <= sample_bytes
        ).select(["turn"])
        sample = pool.join(
            broadcast(docs.sparkSession.createDataFrame(sample_keys)), "turn"
        ).orderBy("turn")
        columns = sample.select("text", "toxic").toArrow().columns
    # Pass `train_cnn` the only reference to the texts so they are freed as soon as they are hashed.
    network = train_cnn(columns.pop(0), columns.pop().to_numpy(), config)
    arrays.release_memory()
    return network


def score_toxicity(docs: DataFrame, network: TextCnn) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 for the full text. Null texts are scored as empty, and ids are ignored."""
    return spread(docs).withColumn("score", _toxicity_score(docs, network))


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_examples: int = 5
) -> DataFrame:
    """Return a materialised `(lang, threshold)` table that maximises F1 on each language's labelled documents.

    Ties go to the threshold closest to 0.5, then to the lower one. Null is treated as its own language.
    Languages with fewer than `min_examples` documents in either class are omitted.
    """
    score_bin = least(floor(col("score") * _BINS), lit(_BINS - 1)).alias("step")
    labelled = scored.select("doc_id", "lang", score_bin).join(
        _aggregate_labels(labels), "doc_id"
    )
    bin_counts = labelled.groupBy("lang", "step").agg(
        count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean")
    )
    is_rejected = col("step") >= col("cut")
    metrics = (
        bin_counts.withColumn("cut", explode(sequence(lit(1), lit(_BINS - 1))))
        .groupBy("lang", "cut")
        .agg(
            least(F.sum("toxic"), F.sum("clean")).alias("examples"),
            try_divide(
                2 * F.sum(when(is_rejected, col("toxic"))),
                F.sum("toxic") + F.sum(when(is_rejected, col("toxic") + col("clean"))),
            ).alias("f1"),
        )
    )
    distance_from_default = F.abs(col("cut") - DEFAULT_THRESHOLD * _BINS)
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(desc("f1"), distance_from_default, "cut")
    )
    best = (
        metrics.where(col("examples") >= min_examples)
        .withColumn("rank", rank)
        .where("rank = 1")
    )
    return keep(
        best.select("lang", (col("cut") / _BINS).alias("threshold")), "thresholds"
    )


def apply_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the per-language `threshold` (default 0.5) and a `rejected` flag for scores at or above it."""
    tmp_col = temp_column_name()
    new_columns = {"threshold": col(tmp_col), "rejected": col("score") >= col(tmp_col)}
    return (
        _with_threshold(scored, thresholds, tmp_col)
        .withColumns(new_columns)
        .drop(tmp_col)
    )


def drop_toxic(docs: DataFrame, network: TextCnn, thresholds: DataFrame) -> DataFrame:
    """Filter to the rows that score below their language's threshold, leaving their columns unchanged."""
    tmp_col = temp_column_name()
    return (
        _with_threshold(spread(docs), thresholds, tmp_col)
        .where(_toxicity_score(docs, network) < col(tmp_col))
        .drop(tmp_col)
    )


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    by_document = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    return by_document.agg(bool_or(col("toxic").cast("int") == 1).alias("toxic"))


def _toxicity_score(docs: DataFrame, network: TextCnn) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(network))

    @arrow_udf("double")
    def score_batch(texts: pa.Array) -> pa.Array:
        scores = arrays.map_slices(
            lambda x: pa.array(TextCnn(*broadcast_model.value).score(x)),
            texts,
            _SLICE_BYTES,
        )
        arrays.release_memory()
        return scores

    return score_batch(text_or_empty())


def _with_threshold(docs: DataFrame, thresholds: DataFrame, name: str) -> DataFrame:
    lang_col = temp_column_name()
    lang_thresholds = thresholds.select("lang", "threshold").toDF(lang_col, name)
    joined = docs.join(lang_thresholds, col("lang").eqNullSafe(col(lang_col)), "left")
    return joined.withColumn(name, coalesce(name, lit(DEFAULT_THRESHOLD))).drop(
        lang_col
    )
