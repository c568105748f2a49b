"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    create_docs_df,
    nulls_last,
    edge_case_rows,
    random_text,
    count_rows,
)
from tillcast.llm import near_duplicates, queries
from tillcast.llm.components import connected_components
from tillcast.llm.kernels import minhash
from tillcast.llm.near_duplicates import (
    NearDedupConfig,
    drop_near_duplicates,
    near_copies,
)

COLUMNS = ["doc_id", "class_id", "n_links", "kept"]


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", (text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_clusters(rows):
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1]) for row in rows]
    degrees = Counter()
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if 5 * min(len(shingle_sets[a]), len(shingle_sets[b])) < 4 * max(
            len(shingle_sets[a]), len(shingle_sets[b])
        ):
            continue
        if 9 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b])
        ):
            degrees.update((a, b))
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    representatives = [
        min(members, key=lambda i: (nulls_last(ids[i]), i)) for members in clusters
    ]
    return Counter(
        (ids[i], ids[rep], degrees[i], i == rep)
        for i, rep in enumerate(representatives)
    )


def replace_random_words(text, seed, num_replacements):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"changed{rng.randrange(3)}"
    return " ".join(words)


def test_report_matches_brute_force(spark, chain, documents):
    expected = brute_force_clusters([(row["doc_id"], row["text"]) for row in documents])
    assert count_rows(queries.near_copy_classes(spark, chain), *COLUMNS) == expected


def test_handles_tiled_groups_transitive_matches_and_edge_cases(
    spark, without_broadcasts
):
    rows = edge_case_rows() + [
        (doc_id, replace_random_words(random_text(1, 150), doc_id, doc_id % 4))
        for doc_id in range(120)
    ]
    chain_words = random_text(2, 400).split()
    rows += [
        (200 + (step * 7) % 30, " ".join(chain_words[step * 8 :][:100]))
        for step in range(30)
    ]
    words = random_text(3, 104).split()
    # Threshold boundary: of document 300's 100 shingles, 301 shares 80 and 302 shares 79.
    rows += [
        (300, " ".join(words)),
        (301, " ".join(words[:84]).upper()),
        (302, " ".join(words[21:])),
    ]
    rows += [(400, "two words"), (401, "Two\nwords"), (402, "two words more")]
    actual = count_rows(
        near_copies(create_docs_df(spark, rows), NearDedupConfig(block_rows=25)),
        *COLUMNS,
    )
    assert actual == brute_force_clusters(rows)
    assert {
        (301, 300, 1, False),
        (302, 302, 0, True),
        (401, 400, 1, False),
        (402, 402, 0, True),
    } <= set(actual)


def test_templated_pages_are_verified_once_with_exact_link_counts(spark, monkeypatch):
    # Pages with 1 unique word all match, those with 15 match only shorter pages, and those with 30 don't match.
    def make_page(page_id: int) -> str:
        return random_text(1, 104) + "".join(
            f" own{page_id}x{i}" for i in range((1, 15, 30)[page_id % 3])
        )

    rows = [(doc_id, make_page(doc_id % 280)) for doc_id in range(300)]
    verified_counts = []
    original_verify = near_duplicates._verified
    monkeypatch.setattr(
        near_duplicates,
        "_verified",
        lambda *args: verified_counts.append(args[0].count()) or original_verify(*args),
    )
    assert count_rows(
        near_copies(create_docs_df(spark, rows), NearDedupConfig(block_rows=20)),
        *COLUMNS,
    ) == brute_force_clusters(rows)
    assert verified_counts == [3]


def test_chained_revisions_are_shuffled_only_to_candidate_blocks(spark, monkeypatch):
    words = random_text(4, 420).split()
    partner_stats = []
    with_partners = near_duplicates._with_partners
    rows = [(step, " ".join(words[step * 10 :][:100])) for step in range(32)]

    def record_partner_stats(*args):
        members = with_partners(*args)
        partner_stats.extend(
            members.selectExpr(
                "avg(size(partners))", "min(blocks)", "count(partners)"
            ).first()
        )
        return members

    monkeypatch.setattr(near_duplicates, "_with_partners", record_partner_stats)
    assert count_rows(
        near_copies(create_docs_df(spark, rows), NearDedupConfig(block_bytes=1)),
        *COLUMNS,
    ) == brute_force_clusters(rows)
    assert partner_stats[0] < 9 and partner_stats[1:] == [32, 32]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_docs_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "similarity, least, most", [(0.8, 0.9999, 1), (0.5, 0, 0.005), (0.2, 0, 0)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    similarity, least, most
):
    min_matches = NearDedupConfig().least_matches()
    num_pairs = 50_000
    sketch_steps = (
        np.random.default_rng(0).random(
            (len(min_matches), num_pairs + 1, minhash.PRUNING_STEP_SIZE)
        )
        > similarity
    ).astype(np.uint8)
    sketch_steps[:, 0] = 0
    assert (
        least
        <= len(
            minhash.prune_candidates(
                sketch_steps, 0, np.arange(1, num_pairs + 1), min_matches
            )
        )
        / num_pairs
        <= most
    )


def test_minhash_values_match_independently_with_jaccard_probability():
    texts = [
        " ".join(random_text(seed, 104).split()[:num_words])
        for seed in range(1000)
        for num_words in (104, 84)
    ]
    signatures = pa.Table.from_batches(
        minhash.compute_signatures([pa.record_batch({"text": texts})], 5, 32, 5)
    )
    values = np.frombuffer(
        b"".join(signatures["sketch"].to_pylist()), np.uint8
    ).reshape(-1, 2, 160)
    match_rates = (values[:, 0] == values[:, 1]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.005)
    assert match_rates.std() == pytest.approx((0.8 * 0.2 / 160) ** 0.5, rel=0.1)


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 140)),
        (900, 900),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert actual == dict.fromkeys(path, 0) | dict.fromkeys(
        [500, *range(100, 140)], 100
    )


@pytest.mark.parametrize("settings", [{"threshold": 0}, {"bands": 3}, {"tolerance": 1}])
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        NearDedupConfig(**settings)
