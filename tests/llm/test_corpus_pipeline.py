"""End-to-end tests that each pipeline stage processes the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.samples import create_docs_df, edge_case_rows, random_text


def test_injected_rows_are_dropped_at_expected_stages(spark, tmp_path):
    clean_rows = [(i, random_text(i, 200), "en", f"source{i % 4}") for i in range(60)]
    unknown_lang = (100, random_text(1, 200, "абвгдежзиклмно"), None, "web")
    exact_duplicate = (101, random_text(3, 200).replace(" ", "\n\t"), "en", "web")
    near_duplicate = (102, random_text(4, 200) + " one more remark", "en", "web")
    docs = create_docs_df(
        spark,
        [*clean_rows, unknown_lang, exact_duplicate, near_duplicate, *edge_case_rows()],
    )
    docs.write.parquet(str(tmp_path / "documents"))
    segments = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == docs.columns for df in stage_dfs)
    filtered, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert filtered == Counter([*range(60), 101, 102, None, -4, -5, -5, -5, -6, -7])
    assert exact_deduped == filtered - Counter([101, None, -5])
    assert near_deduped == exact_deduped - Counter([102])
    assert mixed != near_deduped and mixed <= near_deduped + near_deduped
    word_counts = [
        sum(len(row.text.split()) for row in df.collect()) for df in stage_dfs[2:]
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=15_000)
    assert (
        Counter(segment.doc_id for segment in segments if segment.start == 0) == mixed
    )


def test_empty_input(spark, tmp_path):
    create_docs_df(spark, []).write.parquet(str(tmp_path / "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
