"""A global LSTM network for all series, trained on Spark with data-parallel gradient aggregation.

Each history is split into two-week blocks, aligned to its last date. The network predicts a block
from the preceding blocks, reading one week per time step. Examples are assigned to mini-batches by
hash, scaled once and shuffled into a few partitions per batch. A training step reads only its batch's
partitions, and only each task's summed gradient, a few thousand values, is sent to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    concat,
    datediff,
    expr,
    first,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    xxhash64,
)

from tillcast.functions.numeric import finite_or_null
from tillcast.models.kernels import lstm, sequences
from tillcast.models.packing import make_struct_udf
from tillcast.operators.series import series_window

BLOCK_DAYS = 14
CONTEXT_BLOCKS = 4

# The number of examples that justifies a separate task, and the chunk size whose arrays fit in the CPU cache.
EXAMPLES_PER_TASK = 2_000
EXAMPLES_AT_ONCE = 256


@dataclass(frozen=True)
class NetworkConfig:
    """Network size and training hyperparameters.

    ``batches`` is the number of steps per epoch. It defaults to the fourth root of the number of
    examples, so more data gives both more steps and less noisy gradients.
    """

    hidden: int = 16
    epochs: int = 4
    learning_rate: float = 0.03
    batches: int | None = None
    seed: int = 0


DEFAULT_NETWORK = NetworkConfig()


def build_sequence_examples(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one row per series and ``block``, with its values as ``target`` and the preceding ones as ``context``.

    Block 0 ends on the last history date, and days without a history value are null. Block 1 is
    the forecast block; it holds the ``holdout`` instead of a target. The context is all null for
    a series' oldest block and for blocks that follow a long gap.
    """
    last_ds = F.max(expr("if(is_history, ds, NULL)")).over(series_window(keys))
    indexed_days = (
        days.filter("is_history OR is_holdout")
        .withColumn("lead_days", datediff("ds", last_ds))
        .filter("lead_days IS NOT NULL")
        .withColumn("block", expr(f"if(is_holdout, 1, ceil(lead_days / {BLOCK_DAYS}))"))
        .withColumn(
            "slot", expr(f"if(is_history, pmod(lead_days - 1, {BLOCK_DAYS}), NULL)")
        )
    )
    pivot_sql = ", ".join(
        f"max(if(slot = {slot}, y, NULL))" for slot in range(BLOCK_DAYS)
    )
    # Aggregations with collect_list do not support codegen, so reduce days to blocks before collecting the holdout.
    holdout_ds = expr("if(is_holdout, ds, NULL)").alias("held_ds")
    pre_aggregated = indexed_days.groupBy(*keys, "block", holdout_ds).agg(
        expr(f"array({pivot_sql})").alias("target"),
        F.max("y").alias("y"),
        F.max("lead_days").alias("lead_days"),
    )
    blocks = pre_aggregated.groupBy(*keys, "block").agg(
        first("target").alias("target"),
        expr(
            "collect_list(struct(held_ds AS ds, y, lead_days)) FILTER (WHERE block = 1)"
        ).alias("holdout"),
    )
    block_window = series_window(keys).orderBy("block")
    null_block = array_repeat(lit(None).cast("double"), BLOCK_DAYS)
    context_blocks = [
        coalesce(
            first("target").over(block_window.rangeBetween(-lag, -lag)), null_block
        )
        for lag in range(CONTEXT_BLOCKS, 0, -1)
    ]
    return blocks.withColumn("context", concat(*context_blocks))


def _partition_examples(
    train_df: DataFrame, keys: Sequence[str], batches: int, partitions_per_batch: int
) -> RDD:
    """Scale the examples and serialize them as matrices, in ``partitions_per_batch`` consecutive partitions per batch.

    Every epoch reuses the same shuffle files, so no caching is needed.
    """

    def scale_and_serialize(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            rows = sequences.build_training_rows(
                sequences.lists_to_matrix(chunk["context"]),
                sequences.lists_to_matrix(chunk["target"]),
            )
            order = np.argsort(chunk["part"].to_numpy(), kind="stable")
            partition_ids, offsets = np.unique(
                chunk["part"].to_numpy()[order], return_index=True
            )
            serialized = [
                matrix.tobytes() for matrix in np.split(rows[order], offsets[1:])
            ]
            yield pa.record_batch({"part": partition_ids, "examples": serialized})

    batch_id = pmod(xxhash64(*keys, "block"), lit(batches))
    partition_id = (
        (batch_id * partitions_per_batch + spark_partition_id() % partitions_per_batch)
        .cast("int")
        .alias("part")
    )
    scaled = train_df.select("context", "target", partition_id).mapInArrow(
        scale_and_serialize, "part int, examples binary"
    )
    return scaled.repartitionById(batches * partitions_per_batch, "part").rdd


def _mean_gradient(
    examples_rdd: RDD, partitions: Sequence[int], weights: np.ndarray, hidden_size: int
) -> np.ndarray:
    """Compute the loss gradient averaged over the examples in ``partitions``."""

    def sum_gradients(records: Iterator[Row]) -> Iterator[np.ndarray]:
        def compute_gradient(rows: np.ndarray) -> np.ndarray:
            x, target = sequences.split_input_and_target(rows, BLOCK_DAYS)
            # The last element holds the example count.
            return np.append(
                lstm.loss_and_gradient(weights, x, target, hidden_size)[1], len(rows)
            )

        total = np.zeros(len(weights) + 1)
        buffer = np.empty((0, (CONTEXT_BLOCKS + 1) * BLOCK_DAYS))
        for record in records:
            buffer = np.concatenate(
                [buffer, np.frombuffer(record.examples).reshape(-1, buffer.shape[1])]
            )
            while len(buffer) >= EXAMPLES_AT_ONCE:
                total = total + compute_gradient(buffer[:EXAMPLES_AT_ONCE])
                buffer = buffer[EXAMPLES_AT_ONCE:]
        yield total + compute_gradient(buffer) if len(buffer) else total

    total = sum(
        examples_rdd.context.runJob(examples_rdd, sum_gradients, list(partitions))
    )
    return total[:-1] / max(total[-1], 1)


def train_network(
    examples: DataFrame, keys: Sequence[str], config: NetworkConfig = DEFAULT_NETWORK
) -> np.ndarray:
    """Train with Adam (Kingma and Ba, 2015) on every history block that has a context, and return the weights.

    Batches are assigned by hash and gradients are summed, so the result does not depend on how
    the examples are partitioned or on task retries.
    """
    weights = lstm.initial_weights(
        sequences.NUM_INPUT_FEATURES, config.hidden, BLOCK_DAYS, config.seed
    )
    train_df = examples.filter("block <= 0 AND array_max(context) IS NOT NULL")
    if not (n_examples := train_df.count()):
        return weights
    batches = config.batches or math.ceil(n_examples**0.25)
    n_steps = config.epochs * batches
    first_moment = 0.0
    second_moment = 0.0
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    partitions_per_batch = min(
        parallelism, math.ceil(n_examples / batches / EXAMPLES_PER_TASK)
    )
    examples_rdd = _partition_examples(train_df, keys, batches, partitions_per_batch)
    for step in range(n_steps):
        start = step % batches * partitions_per_batch
        gradient = _mean_gradient(
            examples_rdd,
            range(start, start + partitions_per_batch),
            weights,
            config.hidden,
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient * gradient
        direction = (
            first_moment
            / (1 - 0.9 ** (step + 1))
            / (np.sqrt(second_moment / (1 - 0.999 ** (step + 1))) + 1e-6)
        )
        weights = weights - config.learning_rate * (1 - step / n_steps) * direction
    return weights


def network_to_dataframe(
    spark: SparkSession, weights: np.ndarray, config: NetworkConfig
) -> DataFrame:
    """Convert a trained network to a single-row DataFrame of its config and ``weights``."""
    return spark.createDataFrame(
        pa.Table.from_pylist([{**asdict(config), "weights": weights}])
    )


def load_network(table: DataFrame) -> tuple[np.ndarray, NetworkConfig]:
    """Load the weights and config from the output of :func:`network_to_dataframe`."""
    fields = table.first().asDict()
    return np.array(fields.pop("weights")), NetworkConfig(**fields)


def predict_network_holdout(
    examples: DataFrame,
    weights: np.ndarray,
    keys: Sequence[str],
    config: NetworkConfig = DEFAULT_NETWORK,
) -> DataFrame:
    """Predict every series' holdout, feeding predictions back recursively beyond the first block."""
    hidden_size = config.hidden

    def predict_batch(contexts: pa.Array, lead_days: pa.Array) -> list[dict]:
        forecasts = sequences.forecast_recursively(
            sequences.lists_to_matrix(contexts),
            lead_days,
            BLOCK_DAYS,
            lambda x: lstm.predict(weights, x, hidden_size),
        )
        return [{"path": forecast} for forecast in forecasts]

    return (
        examples.filter("block = 1")
        .withColumn(
            "path",
            make_struct_udf(predict_batch, "path array<double>")(
                "context", "holdout.lead_days"
            )["path"],
        )
        .select(*keys, "path", posexplode("holdout"))
        .select(*keys, "col.*", finite_or_null(expr("path[pos]")).alias("yhat"))
    )
