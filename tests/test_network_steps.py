"""The cost of a training step depends only on its own mini-batch."""

from __future__ import annotations

import numpy as np

from tests.support import series, tasks_per_stage
from tillcast.models import recurrent
from tillcast.models.kernels import lstm, sequences
from tillcast.models.packing import label_all_as_history
from tillcast.plans.common import STORE_KEYS
from tillcast.sources.scratch import materialize


def make_training_examples(spark, num_partitions: int):
    rng = np.random.default_rng(0)
    values = {
        store: [y if y > 60 else None for y in rng.uniform(50, 150, 280)]
        for store in range(40)
    }
    return materialize(
        recurrent.build_sequence_examples(
            label_all_as_history(series(spark, values)), STORE_KEYS
        ).repartition(num_partitions)
    )


def test_training_step_runs_no_tasks_for_other_batches(spark):
    examples = make_training_examples(spark, 10)
    task_totals = []
    for epochs in (1, 2):
        with tasks_per_stage(spark) as task_counts:
            recurrent.train_network(
                examples, STORE_KEYS, recurrent.NetworkConfig(epochs=epochs, batches=3)
            )
        task_totals.append(sum(task_counts))
    assert task_totals[1] - task_totals[0] == 3


def test_batch_split_across_tasks_matches_full_batch_gradient(spark, monkeypatch):
    monkeypatch.setattr(recurrent, "EXAMPLES_PER_TASK", 400)
    examples = make_training_examples(spark, 5)
    config = recurrent.NetworkConfig(epochs=1, batches=1)
    rows = examples.filter("array_max(context) IS NOT NULL").toArrow()
    x, level, baseline = sequences.build_network_input(
        sequences.lists_to_matrix(rows["context"]), recurrent.BLOCK_DAYS
    )
    initial_weights = lstm.initial_weights(
        sequences.NUM_INPUT_FEATURES, config.hidden, recurrent.BLOCK_DAYS, config.seed
    )
    target = sequences.lists_to_matrix(rows["target"]) / level - baseline
    gradient = lstm.loss_and_gradient(initial_weights, x, target, config.hidden)[
        1
    ] / len(rows)
    expected_weights = initial_weights - config.learning_rate * gradient / (
        np.abs(gradient) + 1e-6
    )
    np.testing.assert_allclose(
        recurrent.train_network(examples, STORE_KEYS, config),
        expected_weights,
        rtol=0,
        atol=1e-12,
    )
