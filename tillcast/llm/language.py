"""Identify languages by nearest TF-IDF centroid, with several per language, and reject low-similarity texts."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    lit,
    shiftrightunsigned,
    split,
    struct,
    xxhash64,
)

from tillcast.llm import corpus
from tillcast.llm.execution import checkpoint_and_release_shuffles
from tillcast.llm.kernels import ngrams

UNDETERMINED = "und"

# Texts are bucketed by the bit length of their n-gram count.
NUM_LENGTH_BUCKETS = 36


@dataclass(frozen=True)
class LanguageIdConfig:
    """Training parameters for the language identification model.

    Each language gets up to ``centroids`` centroids, clustered from a seeded sample of at most
    ``sample_rows`` of its documents. Document frequencies and rejection thresholds are computed from all
    labelled documents. A text is rejected if its cosine similarity is below ``reject_below`` times the
    mean for labelled texts of the same language and length bucket. The model uses 256 KB per centroid.
    Fitting raises an error if there are more than ``max_languages`` distinct labels.
    """

    centroids: int = 4
    sample_rows: int = 2000
    reject_below: float = 0.3
    max_languages: int = 300
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.centroids, self.sample_rows) < 1 or not 0 <= self.reject_below <= 1:
            raise ValueError(
                "centroids and sample_rows must be positive, and reject_below lie in [0, 1]."
            )


@dataclass(frozen=True)
class LanguageIdModel:
    """Fitted model: centroid labels, broadcast IDF and centroids, and rejection thresholds by centroid and length."""

    languages: list[str]
    arrays: Broadcast
    floors: np.ndarray

    def nearest(self, text: Column) -> Column:
        """Return a struct of the nearest ``centroid``, its ``cosine`` and the length bucket (``magnitude``).

        ``text`` must not be null.
        """
        arrays = self.arrays
        return_type = "centroid int, cosine double, magnitude int"
        return arrow_udf(
            lambda texts: ngrams.nearest(texts, *arrays.value), return_type
        )(text)

    def _is_rejected(self, prediction: Column) -> Column:
        thresholds = split(
            lit(",".join(map(str, [*self.floors.ravel(), 0]))), ","
        ).cast("array<double>")
        threshold = coalesce(
            get(
                thresholds,
                prediction["centroid"] * NUM_LENGTH_BUCKETS + prediction["magnitude"],
            ),
            lit(0.0),
        )
        return (prediction["magnitude"] == 0) | (prediction["cosine"] < threshold)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for each row, predicted from its text alone.

        ``lang_pred`` is the language of the nearest centroid, even for a rejected text, and ``score`` is the
        cosine similarity. Ties go to the first language by name. Null texts and texts without letters
        are labelled ``und`` with score 0 and rejected. A model fitted on an empty training set predicts
        ``und`` for every text and rejects only those without letters.
        """
        prediction = col("found")
        language = get(
            lit(self.languages).cast("array<string>"), prediction["centroid"]
        )
        return docs.select(
            corpus.doc_id(), self.nearest(corpus.text()).alias("found")
        ).select(
            "doc_id",
            coalesce(language, lit(UNDETERMINED)).alias("lang_pred"),
            prediction["cosine"].alias("score"),
            self._is_rejected(prediction).alias("rejected"),
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter rejected rows out of ``docs``, preserving all columns. Requires no shuffle."""
        scored = docs.select(
            struct("*").alias("row"), self.nearest(corpus.text()).alias("found")
        )
        return scored.filter(~self._is_rejected(col("found"))).select("row.*")


def _compute_idf(examples: DataFrame, num_docs: int) -> np.ndarray:
    partition_counts = examples.select("text").mapInArrow(
        ngrams.document_frequencies, "feature long, texts long"
    )
    total_counts = (
        partition_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(ngrams.FEATURES)
    doc_freqs[total_counts["feature"].to_numpy()] = total_counts["texts"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _fit_centroids(
    examples: DataFrame,
    lang_counts: DataFrame,
    idf: np.ndarray,
    config: LanguageIdConfig,
) -> tuple[list[str], np.ndarray]:
    """Cluster a sample of each language. Rows are downsampled first to keep the shuffle close to the sample size."""
    downsampled = examples.join(broadcast(lang_counts), "lang").filter(
        col("draw") * col("n") < 1.2 * config.sample_rows
    )
    vectors = downsampled.select("lang", "draw", "text").mapInArrow(
        lambda batches: ngrams.vectorise(batches, idf),
        "lang string, draw double, features array<int>, weights array<float>",
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = vectors.withColumn("place", row_number).filter(
        col("place") <= config.sample_rows
    )
    num_clusters = config.centroids
    centroids = sample.groupBy("lang").applyInArrow(
        lambda group: ngrams.fit_spherical_kmeans(group, num_clusters),
        "lang string, centroid array<float>",
    )
    centroids = centroids.toArrow().sort_by("lang")
    matrix = (
        centroids["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, ngrams.FEATURES)
    )
    return centroids["lang"].to_pylist(), np.ascontiguousarray(matrix.T)


def _mean_cosines_by_length(examples: DataFrame, model: LanguageIdModel) -> np.ndarray:
    """Return the mean cosine similarity of each language's examples, indexed by centroid and length bucket.

    Empty buckets are forward-filled from the nearest shorter bucket. Below the shortest observed bucket,
    the mean scales with the square root of the length, as it does for a small sample of n-grams.
    """
    scored = examples.select("lang", model.nearest(col("text")).alias("found")).select(
        "lang", "found.*"
    )
    means: dict[str, dict[int, float]] = {}
    # Cast to decimal so the average does not depend on summation order.
    for row in (
        scored.groupBy("lang", "magnitude")
        .agg(avg(col("cosine").cast("decimal(7, 6)")))
        .collect()
    ):
        means.setdefault(row[0], {})[row[1]] = float(row[2])

    def estimate_mean(bucket_means: dict[int, float], bucket: int) -> float:
        nearest = max(
            (observed for observed in bucket_means if observed <= bucket),
            default=min(bucket_means),
        )
        return bucket_means[nearest] * 2 ** (min(bucket - nearest, 0) / 2)

    return np.array(
        [
            [estimate_mean(means[lang], bucket) for bucket in range(NUM_LENGTH_BUCKETS)]
            for lang in model.languages
        ]
    )


def fit_language_id_model(
    labelled_docs: DataFrame, config: LanguageIdConfig = LanguageIdConfig()
) -> LanguageIdModel:
    """Fit a model on the rows of ``labelled_docs`` with a non-null ``lang`` and at least one letter in ``text``.

    Each text is represented as a unit vector of its lowercase letter 1- to 4-grams, hashed to 65,536
    features and weighted by TF-IDF with logarithmic term frequency. Rows are not deduplicated.
    The document id is used only for sampling.
    """
    sample_key = (
        shiftrightunsigned(xxhash64(lit(config.seed), corpus.row_key()), 11) / 2.0**53
    )
    examples = labelled_docs.select(
        col("lang").cast("string"), sample_key.alias("draw"), corpus.text()
    )
    examples = examples.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    lang_counts = checkpoint_and_release_shuffles(
        examples.groupBy("lang").agg(count("*").alias("n"))
    )
    num_languages, num_docs = lang_counts.agg(count("*"), F.sum("n")).first()
    if num_languages > config.max_languages:
        raise ValueError(
            f"The labels name {num_languages} languages; max_languages is {config.max_languages}."
        )
    idf = _compute_idf(examples, num_docs or 0)
    languages, centroids = _fit_centroids(examples, lang_counts, idf, config)
    model = LanguageIdModel(
        languages,
        labelled_docs.sparkSession.sparkContext.broadcast((idf, centroids)),
        np.zeros(0),
    )
    return replace(
        model, floors=config.reject_below * _mean_cosines_by_length(examples, model)
    )
