"""Corpus pipeline: filter toxic text, deduplicate lines and documents, remove benchmark contamination, then tokenize.

Each stage is a function of `(spark, docs, data_dir)` that takes the full output of the previous stage.
All but the last preserve the input columns. Null and empty texts pass every filter and
produce no tokens; line deduplication also collapses rows with the same id and text into one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from meterlens.llm import decontamination, line_dedup, minhash, pieces, toxicity
from meterlens.llm.frames import write_table
from meterlens.llm.joins import prefilter_by_bitmap
from meterlens.llm.queries import (
    PIECE_MODEL,
    read_corpus_table,
    resolve_tokenizer_path,
    read_training_labels,
)
from meterlens.sources.workspace import new_run_dir

# Fewer rows per band than the default keep the false negative rate at about 3e-6 for this lower threshold.
NEAR_COPIES = minhash.MinHashConfig(threshold=0.8, bands=42, band_rows=6)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold, calibrated on the labelled corpus."""
    corpus = read_corpus_table(spark, data_dir, "documents")
    labels = read_training_labels(spark, data_dir)
    model = toxicity.fit_toxicity(corpus, labels)
    scored_df = toxicity.score_toxicity(
        prefilter_by_bitmap(corpus, labels, "doc_id"), model
    )
    return toxicity.drop_toxic(
        docs, model, toxicity.calibrate_thresholds(scored_df, labels)
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first of any exact or near-duplicate lines, drop documents left with none, and recompute `n_chars`."""
    deduped_df = line_dedup.drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in deduped_df.columns
        else deduped_df
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id in each cluster."""
    return minhash.drop_near_duplicates(docs, NEAR_COPIES)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a `benchmark` item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's SentencePiece token ids and a flag for whether they decode back to the original text."""
    return pieces.encode_pieces(
        docs, pieces.read_piece_model(resolve_tokenizer_path(PIECE_MODEL))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result as Parquet under `spark.checkpoint.dir`."""
    run_dir = new_run_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs
