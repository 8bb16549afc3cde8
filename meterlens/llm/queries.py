"""Named corpus queries. Each runs one operator with production settings on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    nvl2,
    octet_length,
    raise_error,
    sha2,
    size,
    sort_array,
    transform,
)

from meterlens.llm import (
    decontamination,
    embedding_dedup,
    katz,
    line_dedup,
    minhash,
    pieces,
    secret_scan,
    token_counts,
    toxicity,
    warc_reader,
    warc_writer,
)
from meterlens.llm.frames import keep, text_or_empty
from meterlens.sources.tables import table_path
from meterlens.sources.workspace import new_run_dir

COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 2048
LANGUAGE_MODEL_FOLDS = 10
TOXICITY_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: documents, labels, benchmark, embeddings or pages."""
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the fold held out from training. Rows with a null id are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(True))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training split of the toxicity labels; the rest are held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").where(~held_out(TOXICITY_FOLDS))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per fixed pattern, a digest of those matches, and all secret spans as text."""

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda hit: concat_ws(":", hit["kind"], hit["start"], hit["end"])
        )
        return array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda hit: hit["kind"].isin(*kinds))

    return secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and return each document's line counts and remaining text."""
    deduplicated = line_dedup.dedup_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return deduplicated.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's piece ids, piece counts, and whether the ids decode back to the original text."""
    model = pieces.read_piece_model(resolve_tokenizer_path(PIECE_MODEL))
    encoded = pieces.encode_pieces(
        read_corpus_table(spark, data_dir, "documents"), model
    )
    return encoded.select(
        "doc_id", "n_pieces", "n_byte_pieces", "round_trip", "piece_ids"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component (Jaccard similarity >= 0.85 on five-word shingles) and whether it is kept."""
    components = minhash.near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count (cosine similarity threshold 0.9), its component, and whether it is kept."""
    components = embedding_dedup.embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 90% of the corpus and a unigram model."""
    scores = katz.fit_and_score(
        read_corpus_table(spark, data_dir, "documents"), ~held_out(LANGUAGE_MODEL_FOLDS)
    )
    return scores.select(
        "doc_id",
        (~col("trained")).alias("held_out"),
        *scores.drop("doc_id", "trained").columns,
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, deduplicating large payloads, then read back and return each record's metadata."""
    packages = warc_writer.write_packages(
        read_corpus_table(spark, data_dir, "pages"), new_run_dir(spark, "archive")
    )
    records = warc_reader.read_records(warc_reader.read_index(packages), payloads=False)
    validated_type = nvl2(
        "problem", raise_error(concat_ws(": ", "path", "problem")), "record_type"
    )
    return warc_reader.resolve_revisits(records).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        validated_type.alias("record_type"),
        "refers_to",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    counts = token_counts.count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity with a model trained on 80% of the labels, and apply 0.5 and per-language thresholds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_training_labels(spark, data_dir)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    scored = keep(scored.select("doc_id", "lang", "score"), "toxicity-scores")
    return toxicity.apply_thresholds(
        scored, toxicity.calibrate_thresholds(scored, labels)
    ).select(
        "doc_id",
        held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in 10-grams shared with benchmark items, and a digest of the item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
