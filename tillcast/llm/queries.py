"""Reports that each run one corpus operator on a full source table with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, crc32, expr, length, lit

from tillcast.llm import corpus
from tillcast.llm.exact_dedup import exact_copies
from tillcast.llm.html_text import extract_text
from tillcast.llm.language import fit_language_id_model
from tillcast.llm.licenses import scan_licenses
from tillcast.llm.mixing import MixConfig, mix_sources
from tillcast.llm.near_duplicates import near_copies
from tillcast.llm.packing import pack_chunks
from tillcast.llm.repeated_passages import remove_repeats
from tillcast.llm.tokens import count_tokens, tokenize_and_chunk

# Source weights cycle through 5, 2 and 1. The budget is 1.5x the corpus size, and no document is used more than twice.
TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, epochs=2)

# Documents that fit in one sequence are split only if the overall padding fraction would exceed this.
MAX_PADDING = 0.01


def near_copy_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return near_copies(corpus.read_table(spark, source)).drop("row_key")


def license_report(spark: SparkSession, source: str) -> DataFrame:
    """Report where each document explicitly names a licence, and which licence notices it contains."""
    return scan_licenses(corpus.read_table(spark, source)).documents.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.start) AS first_word",
        "array_max(places.start) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. The 20% flagged as ``held_out`` are excluded from training."""
    docs = corpus.read_table(spark, source)
    held_out = coalesce(crc32(corpus.doc_id().cast("string")) % 5 == 0, lit(True))
    predictions = fit_language_id_model(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words the training mix takes from each document, along with its source's size and target."""
    mix = mix_sources(corpus.read_table(spark, source), TRAINING_MIX)
    # Safe to broadcast: the number of sources is bounded by the config's limit on membership patterns.
    joined = mix.selection.join(broadcast(mix.sources), expr("sources[0] <=> source"))
    return joined.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repeated_passage_report(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeated 200-byte substrings and report per-document removal counts and a hash of the remaining bytes."""
    return remove_repeats(corpus.read_table(spark, source)).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    extracted = extract_text(
        corpus.read_table(spark, source, "pages").select("page_id", "url", "html")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def packing_layout(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences and return each chunk's position, with a checksum instead of its ids."""
    columns = [
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return pack_chunks(
        tokenize_and_chunk(docs, tokenizer=tokenizer),
        max_padding=MAX_PADDING,
        columns=columns,
    )


def packed_sequences(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the packing layout of all documents in 4,096-token sequences."""
    return packing_layout(corpus.read_table(spark, source), tokenizer)


def token_counts(
    spark: SparkSession, source: str, tokenizer: str | None = None, limit: int = 2048
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``limit`` tokens."""
    counts = count_tokens(corpus.read_table(spark, source), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def exact_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    return exact_copies(corpus.read_table(spark, source)).drop("row_key")
