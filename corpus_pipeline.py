"""Turn raw documents into packed training sequences: language filtering, deduplication, source mixing, packing.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last return rows of their input and preserve every column, regardless of its name.
Null text is treated as empty, null ids sort last, and empty input produces empty output.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm.corpus import read_table
from tillcast.llm.exact_dedup import drop_exact_duplicates
from tillcast.llm.language import fit_language_id_model
from tillcast.llm.mixing import mix_sources
from tillcast.llm.near_duplicates import drop_near_duplicates
from tillcast.llm.queries import TRAINING_MIX, packing_layout
from tillcast.sources.scratch import get_shared_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages learned from the corpus's labels.

    Unlabelled documents are classified like any other, and duplicate rows are kept or dropped together.
    """
    return fit_language_id_model(docs).accepted(docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping a single row with the smallest id per group."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per connected component (Jaccard threshold 0.8, five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the training mix, emitting each document zero, one or two times.

    Null is treated as a separate source.
    """
    return mix_sources(docs, TRAINING_MIX).documents


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 4,096-token sequences, returning one row per document segment."""
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_first_copies),
    ("near_duplicates", keep_one_of_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage is written as Parquet under ``output`` and read back for the next. The directory must not
    contain a previous run; it defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output = output or f"{get_shared_dir(spark)}/corpus-{uuid4().hex}"
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs
