"""TF-IDF vectorisation of hashed character n-grams, spherical k-means, and nearest-centroid lookup."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tillcast.llm.kernels.arrays import counts_to_offsets, to_list_array, slice_batches

LONGEST_NGRAM = 4
FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS

# Characters per chunk. Limits how many of a text's n-grams are in memory at once.
CHUNK = 1 << 20

CLUSTER_STEPS = 10


def _iter_ngram_features(text: str) -> Iterator[np.ndarray]:
    """Yield n-gram feature indices per chunk, ignoring case and collapsing non-letter runs to one separator."""
    tail = np.zeros(1, np.uint32)
    for start in range(0, len(text) + 1, CHUNK):
        chunk = text[start : start + CHUNK].lower() + " " * (start + CHUNK > len(text))
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        is_letter = np.strings.isalpha(code_points.view("U1"))
        follows_letter = np.concatenate((tail[-1:] > 0, is_letter[:-1]))
        code_points = np.concatenate(
            (tail, (code_points * is_letter)[is_letter | follows_letter])
        )
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        features = []
        for n in range(LONGEST_NGRAM):
            hashes = (
                (hashes[:-1] ^ hashes[:-1] >> 15) + code_points[n:] + 1
            ) * np.uint32(0x9E3779B1)
            features.append(hashes[max(len(tail) - n, 0) :])
        yield np.concatenate(features) >> (32 - FEATURE_BITS)
        tail = code_points[1 - LONGEST_NGRAM :]


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sorted feature indices and their counts. Both are empty if the text has no letters."""
    if len(text) < CHUNK:
        return np.unique(next(_iter_ngram_features(text)), return_counts=True)
    counts = sum(
        np.bincount(features, minlength=FEATURES)
        for features in _iter_ngram_features(text)
    )
    return np.flatnonzero(counts), counts[counts > 0]


def _normalised_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return weights / np.sqrt(np.square(weights).sum())


def _iter_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    return (text.as_py() for batch in batches for text in batch["text"])


def document_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the document frequency of each ``feature`` within a partition."""
    doc_freqs = np.zeros(FEATURES, np.int64)
    for text in _iter_texts(batches):
        doc_freqs[ngram_counts(text)[0]] += 1
    yield pa.record_batch(
        {"feature": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
    )


def vectorise(
    batches: Iterable[pa.RecordBatch], idf: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with the ``features`` and ``weights`` of its sparse, L2-normalised TF-IDF vector."""
    for batch in slice_batches(batches, "text", CHUNK):
        term_counts = [ngram_counts(text) for text in _iter_texts([batch])]
        offsets = counts_to_offsets([len(features) for features, _ in term_counts])
        features = to_list_array(
            np.concatenate([features for features, _ in term_counts]).astype(np.int32),
            offsets,
        )
        weights = to_list_array(
            np.concatenate([_normalised_tfidf(*pair, idf) for pair in term_counts]),
            offsets,
        )
        yield batch.drop_columns("text").append_column(
            "features", features
        ).append_column("weights", weights)


def _cosine_similarities(
    features: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    return np.einsum("i,ij->j", weights, centroids.take(features, axis=0))


def fit_spherical_kmeans(sample: pa.Table, num_clusters: int) -> pa.Table:
    """Fit spherical k-means on one language's sample, assigning initial clusters round-robin in ``draw`` order."""
    sample = sample.sort_by("draw")
    vectors = list(zip(sample["features"].to_numpy(), sample["weights"].to_numpy()))
    labels = np.arange(len(vectors)) % num_clusters
    for _ in range(CLUSTER_STEPS):
        labels = np.unique(labels, return_inverse=True)[1]
        centroids = np.zeros((FEATURES, labels.max() + 1), np.float32)
        for (features, weights), label in zip(vectors, labels):
            centroids[features, label] += weights
        centroids /= np.maximum(
            np.linalg.norm(centroids, axis=0), np.finfo(np.float32).tiny
        )
        prev_labels = labels
        labels = np.array(
            [_cosine_similarities(*vector, centroids).argmax() for vector in vectors]
        )
        if np.array_equal(prev_labels, labels):
            break
    return pa.table(
        {
            "lang": [sample["lang"][0].as_py()] * centroids.shape[1],
            "centroid": list(centroids.T),
        }
    )


def nearest(texts: pa.Array, idf: np.ndarray, centroids: np.ndarray) -> pa.StructArray:
    """Return each text's nearest ``centroid`` (-1 if none), ``cosine`` similarity and n-gram count bit length."""
    centroid_ids = np.full(len(texts), -1, np.int32)
    magnitudes = np.zeros(len(texts), np.int32)
    cosines = np.zeros(len(texts))
    for row, text in enumerate(texts):
        features, counts = ngram_counts(text.as_py())
        magnitudes[row] = int(counts.sum()).bit_length()
        if len(features) and centroids.size:
            similarities = _cosine_similarities(
                features, _normalised_tfidf(features, counts, idf), centroids
            )
            centroid_ids[row], cosines[row] = similarities.argmax(), min(
                similarities.max(), 1.0
            )
    return pa.StructArray.from_arrays(
        [centroid_ids, cosines, magnitudes], ["centroid", "cosine", "magnitude"]
    )
