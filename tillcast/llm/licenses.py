"""Detect licence notices with an exact set-similarity join between text blocks and templates.

The filters follow Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection" (2008), applied to containment.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    collect_set,
    explode,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    transform,
)

from tillcast.llm import corpus
from tillcast.llm.execution import checkpoint_and_release_shuffles
from tillcast.llm.kernels import word_pairs
from tillcast.llm.license_texts import PHRASES, TEMPLATES

SCAN_SCHEMA = """doc_id long, n_words long, places array<struct<start: long, phrase: int>>,
    blocks array<struct<first_word: long, tokens: array<int>>>"""


@dataclass(frozen=True)
class LicenseScanResult:
    """Results of a licence scan.

    - ``matches``: one row per block-template pair that meets the threshold, with ``doc_id``, the block's
      ``first_word``, the ``template`` index, its ``label`` and the ``containment``.
    - ``documents``: one row per input row, with ``doc_id``, ``n_words``, phrase matches in ``places`` (``start``
      and ``label``, ordered by position), sorted distinct ``labels``, and ``score``. The score is 1 if a phrase
      matched, otherwise the highest containment, or 0 if nothing matched.
    """

    matches: DataFrame
    documents: DataFrame


def _containment_join(
    blocks: DataFrame,
    labels: Sequence[str],
    token_sets: Sequence[set[int]],
    threshold: float,
) -> DataFrame:
    """Return block-template pairs where the fraction of template tokens in the block is at least ``threshold``."""
    spark = blocks.sparkSession
    token_counts = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    rarest_first = sorted(
        set().union(*token_sets), key=lambda token: (token_counts.get(token, 0), token)
    )
    token_ranks = {token: rank for rank, token in enumerate(rarest_first)}
    templates, prefixes = [], []
    for template_id, (label, tokens) in enumerate(zip(labels, token_sets)):
        template_ranks, min_overlap = sorted(
            token_ranks[token] for token in tokens
        ), ceil(Fraction(str(threshold)) * len(tokens))
        templates.append(
            {
                "template": template_id,
                "label": label,
                "wanted": template_ranks,
                "needed": min_overlap,
            }
        )
        # Prefix filter: a block with none of these tokens cannot reach the minimum overlap.
        prefixes += [
            {"template": template_id, "token": token, "needed": min_overlap}
            for token in template_ranks[: 1 - min_overlap or None]
        ]

    rank_lookup = split(
        lit(",".join(str(token_ranks[token]) for token in sorted(token_ranks))), ","
    ).cast("array<long>")
    eligible_blocks = blocks.filter(
        size("tokens") >= min(template["needed"] for template in templates)
    )
    ranked_blocks = eligible_blocks.withColumn(
        "tokens", sort_array(transform("tokens", lambda token: get(rank_lookup, token)))
    )
    probes = ranked_blocks.select("*", posexplode("tokens").alias("position", "token"))
    prefix_matches = probes.join(
        broadcast(spark.createDataFrame(pa.Table.from_pylist(prefixes))), "token"
    )
    # Length and positional filters: enough tokens must remain, from the first shared one, to reach the minimum overlap.
    candidates = prefix_matches.filter("size(tokens) >= needed").filter(
        "size(tokens) - position >= needed"
    )
    candidates = candidates.drop("position", "token", "needed").dropDuplicates(
        ["row", "first_word", "template"]
    )
    candidate_pairs = candidates.join(
        broadcast(spark.createDataFrame(pa.Table.from_pylist(templates))), "template"
    )
    verified = candidate_pairs.withColumn(
        "overlap", size(array_intersect("tokens", "wanted"))
    ).filter("overlap >= needed")
    return verified.withColumn("containment", col("overlap") / size("wanted"))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    threshold: float = 0.8,
) -> LicenseScanResult:
    """Scan the full text of each document for ``templates`` and ``phrases``, both given as (label, text) pairs.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
    The join uses word bigrams as tokens. Blocks are twice as long as the longest template and
    overlap by half, so a notice fits within one block regardless of line breaks. Tokens are
    ordered by their frequency across all blocks in the corpus. Prefix, length and positional filters
    then generate candidates with no false negatives, and each is verified by its exact overlap.
    Only the caller-supplied templates are broadcast.

    A null or empty text has no words, no labels and score 0. Duplicate rows are reported separately.
    """
    template_words = [word_pairs.tokenize_words(text) for _, text in templates]
    phrase_words = [word_pairs.tokenize_words(text) for _, text in phrases]
    if (
        min(map(len, template_words), default=0) < 2
        or not all(phrase_words)
        or not 0 < threshold <= 1
    ):
        raise ValueError(
            "Give templates of two words or more, phrases with words, and a threshold in (0, 1]."
        )
    bigrams = sorted({bigram for words in template_words for bigram in pairwise(words)})
    bigram_to_token = {bigram: token for token, bigram in enumerate(bigrams)}
    token_sets = [
        {bigram_to_token[bigram] for bigram in pairwise(words)}
        for words in template_words
    ]
    stride = max(map(len, template_words))

    texts = docs.select(corpus.doc_id(), corpus.text())
    scanned = texts.mapInArrow(
        lambda batches: word_pairs.scan_phrases_and_pairs(
            batches, phrase_words, bigrams, stride
        ),
        SCAN_SCHEMA,
    )
    scanned = checkpoint_and_release_shuffles(
        scanned.withColumn("row", monotonically_increasing_id())
    )
    blocks = scanned.select("row", "doc_id", inline("blocks"))
    matches = _containment_join(
        blocks, [label for label, _ in templates], token_sets, threshold
    )

    phrase_labels = lit([label for label, _ in phrases]).cast("array<string>")
    phrase_matches = transform(
        "places",
        lambda hit: hit.withField(
            "label", get(phrase_labels, hit["phrase"])
        ).dropFields("phrase"),
    )
    match_summary = matches.groupBy("row").agg(
        collect_set("label").alias("matched"), F.max("containment").alias("best")
    )
    documents = scanned.withColumn("places", phrase_matches).join(
        match_summary, "row", "left"
    )
    documents = documents.selectExpr(
        "doc_id",
        "n_words",
        "places",
        "sort_array(array_union(places.label, coalesce(matched, array()))) AS labels",
        "IF(size(places) > 0, 1D, coalesce(best, 0D)) AS score",
    )
    return LicenseScanResult(
        matches.select("doc_id", "first_word", "template", "label", "containment"),
        documents,
    )
