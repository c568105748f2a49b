"""Mix potentially overlapping sources to target weights while minimising document repetition."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillcast.llm import corpus
from tillcast.llm.execution import (
    NARROW_ROW_BYTES,
    skew_safe_join,
    checkpoint_and_release_shuffles,
)
from tillcast.llm.kernels import selection
from tillcast.llm.quotas import Source, solve_min_cost_flow, allocate_by_weight

# Target rows per sampling bucket. A pattern with n documents uses about sqrt(n) rows per bucket if that is larger.
LOT_ROWS = 4096


@dataclass(frozen=True)
class MixConfig:
    """Target composition and limits of a data mix.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence assigned
    round-robin to the sources in code point order, with the null source last. The total word budget is
    ``budget`` times the corpus word count. No document is used more than ``epochs`` times, which caps each
    target; any excess is redistributed to the other sources. More than ``max_patterns`` source
    combinations raises an error, because their totals are collected to the driver to plan the mix.
    """

    weights: Mapping[Source, float] | Sequence[float] = (1,)
    budget: float = 1.0
    epochs: int = 2
    seed: int = 0
    max_patterns: int = 500_000

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.epochs < 1:
            raise ValueError(
                "Give weights and a budget that are not negative, and one epoch or more."
            )

    def targets(
        self, sizes: Mapping[Source, int], total_words: int
    ) -> dict[Source, Fraction]:
        """Return the target word count per source, given the source ``sizes`` and the corpus's ``total_words``."""
        weights = self.weights
        if not isinstance(weights, Mapping):
            weights = dict(
                zip(
                    sorted(sizes, key=lambda name: (name is None, name)), cycle(weights)
                )
            )
        limits = {source: self.epochs * size for source, size in sizes.items()}
        return allocate_by_weight(Fraction(self.budget) * total_words, weights, limits)


@dataclass(frozen=True)
class MixPlan:
    """A planned data mix and its output documents.

    - ``sources``: each ``source`` with its ``source_size``, ``target`` and ``routed`` word counts. ``routed`` falls
      short only when sources overlap too much for all targets to be met.
    - ``flows``: the ``words`` allocated from each ``pattern`` (a JSON list of sources) to each ``source``.
    - ``selection``: one row per input row, with ``doc_id``, ``sources``, ``size``, ``copies`` and words ``taken``.
    - ``documents``: the input rows with all their columns, repeated once per selected copy.
    """

    sources: DataFrame
    flows: DataFrame
    selection: DataFrame
    documents: DataFrame


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"\S+")).cast("long")


def _source_memberships(docs: DataFrame, source_col: str) -> Column:
    """Return each document's sorted, distinct sources, defaulting to the null source if it has none."""
    sources = (
        col(source_col)
        if docs.select(source_col).dtypes[0][1].startswith("array")
        else array(source_col)
    )
    distinct_sources = sort_array(array_distinct(sources.cast("array<string>")))
    return when(F.size(distinct_sources) > 0, distinct_sources).otherwise(
        array(lit(None).cast("string"))
    )


def _create_df(spark: SparkSession, rows: Sequence[tuple], **types: str) -> DataFrame:
    schema = pa.schema(types.items())
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(types, row)) for row in rows], schema)
    )


def _join_on_pattern(rows: DataFrame, table: DataFrame) -> DataFrame:
    row_bytes = NARROW_ROW_BYTES + octet_length(to_json(struct("*")))
    return skew_safe_join(rows, table, "pattern", "draw", row_bytes=row_bytes)


def _sample_partial_epoch(doc_sizes: DataFrame, usage: DataFrame) -> DataFrame:
    """Sample documents to fill each pattern's word budget remaining after full epochs (``rest``).

    A document is selected if its sampling key (``draw``) is below ``cut`` or listed in ``extra``.
    Keys are bucketed by range. A running total identifies the bucket where the budget is exhausted,
    and only that bucket's documents are examined individually.
    """
    rows = _join_on_pattern(doc_sizes.filter("size > 0"), usage)
    rows = rows.withColumn("lot", floor(col("draw") / 2.0**63 * col("lots")))
    bucket_totals = rows.groupBy("pattern", "lot", "rest").agg(
        F.sum("size").alias("words")
    )
    running_total = F.sum("words").over(Window.partitionBy("pattern").orderBy("lot"))
    cutoff_buckets = bucket_totals.withColumn(
        "room", col("rest") - running_total + col("words")
    ).filter("room >= 0 AND room < words")
    cutoff_buckets = checkpoint_and_release_shuffles(
        cutoff_buckets.select("pattern", col("lot").alias("last_lot"), "room")
    )
    candidates = _join_on_pattern(rows, cutoff_buckets).filter("lot = last_lot")
    candidates = candidates.groupBy("pattern", "room", "draw").agg(
        F.sum("size").alias("size")
    )
    return candidates.groupBy("pattern").applyInArrow(
        lambda bucket: selection.fill_word_budget(bucket),
        "pattern string, cut long, extra array<long>",
    )


def mix_sources(
    docs: DataFrame, rule: MixConfig = MixConfig(), source: str = "source"
) -> MixPlan:
    """Plan a mix of ``docs``, where the ``source`` column holds a source name or an array of names.

    Word counts are aggregated by source membership pattern. A minimum-cost flow allocates each pattern's
    words to the source quotas. Each use of a word counts towards one source, and each additional use
    costs more. Within a pattern, all documents get the same number of full epochs and a sample is used
    once more. The sampling order depends only on the seed, id and text. Documents are never truncated.
    A pattern usually meets its word allocation exactly and is off by at most half a document.

    Null is treated as a separate source. Null and blank texts have size 0, and patterns with no words
    are skipped. Duplicate rows are all counted and are sampled together.
    """
    spark = docs.sparkSession
    sources = _source_memberships(docs, source)
    sample_key = shiftrightunsigned(xxhash64(lit(rule.seed), corpus.row_key()), 1)
    key_cols = [to_json(sources).alias("pattern"), sample_key.alias("draw")]
    size = word_count(corpus.text()).alias("size")
    doc_sizes = checkpoint_and_release_shuffles(
        docs.select(corpus.doc_id(), sources.alias("sources"), size, *key_cols)
    )
    totals = checkpoint_and_release_shuffles(
        doc_sizes.groupBy("pattern").agg(
            F.sum("size").alias("words"), count("*").alias("n")
        )
    )
    if totals.count() > rule.max_patterns:
        raise ValueError(
            f"The corpus has more than {rule.max_patterns} combinations of sources."
        )

    pattern_stats = {
        tuple(json.loads(row.pattern)): row for row in sorted(totals.collect())
    }
    supply = {pattern: row.words for pattern, row in pattern_stats.items()}
    source_sizes = Counter()
    pattern_outflow = Counter()
    source_inflow = Counter()
    for pattern, words in supply.items():
        source_sizes.update(dict.fromkeys(pattern, words))
    targets = rule.targets(source_sizes, sum(supply.values()))
    flows = solve_min_cost_flow(
        supply, {name: round(target) for name, target in targets.items()}, rule.epochs
    )
    for (pattern, name), words in flows.items():
        pattern_outflow[pattern] += words
        source_inflow[name] += words

    usage = [
        (
            row.pattern,
            *divmod(pattern_outflow[pattern], max(row.words, 1)),
            min(row.n // LOT_ROWS + 1, isqrt(row.n)),
        )
        for pattern, row in pattern_stats.items()
    ]
    usage = _create_df(
        spark, usage, pattern="string", epochs="int64", rest="int64", lots="int64"
    )
    plan = checkpoint_and_release_shuffles(
        usage.select("pattern", "epochs").join(
            _sample_partial_epoch(doc_sizes, usage), "pattern", "left"
        )
    )
    copies = expr("epochs + IF(draw < cut OR array_contains(extra, draw), 1, 0)")
    doc_copies = _join_on_pattern(doc_sizes, plan).withColumn("copies", copies)
    docs_with_plan = _join_on_pattern(
        docs.select(struct("*").alias("row"), *key_cols), plan
    )
    source_rows = [
        (name, source_sizes[name], float(target), source_inflow[name])
        for name, target in targets.items()
    ]
    flow_rows = [
        (pattern_stats[pattern].pattern, name, words)
        for (pattern, name), words in flows.items()
    ]
    return MixPlan(
        sources=_create_df(
            spark,
            source_rows,
            source="string",
            source_size="int64",
            target="double",
            routed="int64",
        ),
        flows=_create_df(
            spark, flow_rows, pattern="string", source="string", words="int64"
        ),
        selection=doc_copies.selectExpr(
            "doc_id", "sources", "size", "copies", "copies * size AS taken"
        ),
        documents=docs_with_plan.select(
            "row", explode(array_repeat(lit(0), copies.cast("int")))
        ).select("row.*"),
    )
