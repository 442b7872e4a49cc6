import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.classic.dataframe import DataFrame

from tallymill.llm import jaccard_join
from tallymill.llm.components import connected_components
from tallymill.llm.corpus import join_with_prefilter
from tallymill.llm.count_tree import CountTree, count_vectors
from tallymill.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    similar_components,
    similar_pairs,
)
from tests.helpers import (
    sort_rows,
    rows,
    get_shuffle_file_sizes,
    get_shuffle_write_bytes,
)
from tests.llm.made_up import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    replace_words,
    add_conflicting_columns,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_clusters(documents):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in documents]
    roots = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets, 2):
        if (
            None not in (a, b)
            and shingles_a
            and 100 * len(shingles_a & shingles_b) >= 75 * len(shingles_a | shingles_b)
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return sort_rows(
        (doc_id, len(doc_shingles), roots[doc_id])
        for doc_id, doc_shingles in shingle_sets
    )


def make_adversarial_corpus():
    """Build near-threshold groups, a transitive chain, a large near-duplicate cluster and boilerplate-heavy texts."""
    rng = random.Random(5)
    texts = ["One two", "one\tTWO ", "two one", "É", "é"]
    for size in (8, 12, 40, 104, 404):
        words = generate_text(size, size).split()
        texts += [
            " ".join(words[: 4 + (size - 4) * 3 // 4 - shortfall])
            for shortfall in (0, 1)
        ] + [" ".join(words)]
    for group in range(25):
        size = rng.choice([30, 70, 200])
        texts += [
            replace_words(
                generate_text(-group, size),
                rng.sample(range(size), size // 50 + n % 2),
                n,
            )
            for n in range(4)
        ]
    texts += [
        " ".join(generate_text("chain", 400).split()[start : start + 100])
        for start in range(0, 300, 12)
    ]
    texts += [
        replace_words(
            generate_text("crowd", 150), rng.sample(range(150), rng.randint(1, 5)), n
        )
        for n in range(60)
    ]
    texts += [
        generate_text("passage", 80)
        + " "
        + generate_text(f"own {n}", rng.randint(10, 30))
        for n in range(40)
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts + texts[:20]),
        *(row for row in make_edge_case_rows() if row[0] != 9006),
    ]


@settings(deadline=None)
@given(st.lists(st.text("aAéb\x00 \t\n\v\x1c ", max_size=40), min_size=2, max_size=4))
def test_hashing_preserves_shingle_intersection_sizes(texts):
    hashed = [
        set(hashes.tolist())
        for hashes in SimilarityConfig().shingle_sets(pa.array(texts))
    ]
    unhashed = list(map(shingles, texts))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_count_tree_returns_points_meeting_similarity_bound():
    points = count_vectors(
        SimilarityConfig().shingle_sets(
            pa.array([text for _, text in make_adversarial_corpus() if text])
        )
    )
    tree = CountTree(points)
    is_eligible = np.arange(len(points)) % 5 > 0
    for point in points:
        meets_bound = 4 * np.minimum(points, point).sum(axis=1) >= 3 * np.maximum(
            points, point
        ).sum(axis=1)
        assert sorted(tree.search(point, Fraction(3, 4), is_eligible)) == list(
            np.flatnonzero(meets_bound & is_eligible)
        )


def test_matches_brute_force(spark):
    docs = add_conflicting_columns(
        spark.createDataFrame(make_adversarial_corpus(), DOCS_SCHEMA)
    )
    assert rows(similar_components(docs).drop("row_key")) == brute_force_clusters(
        make_adversarial_corpus()
    )


def test_clusters_isolated_pairs_differing_only_in_word_order(spark):
    # Synthetic data: one text with two words swapped, and one with two middle lines swapped.
    words = generate_text("swapped words", 200).split()
    lines = [generate_text(f"line {n}", 40) for n in range(5)]
    texts = [" ".join(words), "\n".join(lines)]
    words[60], words[140], lines[1], lines[3] = (
        words[140],
        words[60],
        lines[3],
        lines[1],
    )
    documents = list(enumerate([*texts, " ".join(words), "\n".join(lines)]))
    actual = rows(
        similar_components(spark.createDataFrame(documents, DOCS_SCHEMA)).drop(
            "row_key"
        )
    )
    assert actual == brute_force_clusters(documents) and [row[2] for row in actual] == [
        0,
        1,
        0,
        1,
    ]


def test_tiled_join_matches_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 3)
    monkeypatch.setattr(jaccard_join, "MAX_FREQUENT", 100)
    components_df = similar_components(
        spark.createDataFrame(make_adversarial_corpus(), DOCS_SCHEMA)
    )
    assert rows(components_df.drop("row_key")) == brute_force_clusters(
        make_adversarial_corpus()
    )


def test_multi_pass_join_matches_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MIN_WAVE_SHINGLES", 1)
    components_df = similar_components(
        spark.createDataFrame(make_adversarial_corpus(), DOCS_SCHEMA)
    )
    assert rows(components_df.drop("row_key")) == brute_force_clusters(
        make_adversarial_corpus()
    )


def test_cleans_up_signature_and_text_shuffle_files(spark, as_if_large, monkeypatch):
    # Keep references to the plans so an incidental garbage collection cannot delete their shuffle files.
    plans = []
    original_checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df: plans.append(df) or original_checkpoint(df)
    )
    documents = [
        (n, replace_words(generate_text(n // 2, 3_000), [n], n)) for n in range(60)
    ]
    files_before = get_shuffle_file_sizes(spark)
    components_df = similar_components(spark.createDataFrame(documents, DOCS_SCHEMA))
    remaining_bytes = sum(
        size
        for path, size in get_shuffle_file_sizes(spark).items()
        if path not in files_before
    )
    assert remaining_bytes < sum(len(text) for _, text in documents) / 10
    assert rows(components_df.select("doc_id", "component_id")) == sort_rows(
        (n, n - n % 2) for n in range(60)
    )


def test_join_prefilter_avoids_shuffling_unmatched_texts(spark, as_if_large):
    documents = [(n, generate_text(n, 1_000)) for n in range(200)]
    bytes_before = get_shuffle_write_bytes(spark)
    actual = rows(
        join_with_prefilter(
            spark.createDataFrame(documents, DOCS_SCHEMA),
            spark.range(0, 200, 50).toDF("doc_id"),
            "doc_id",
        )
    )
    assert actual == sort_rows(documents[::50])
    assert (
        get_shuffle_write_bytes(spark) - bytes_before
        < sum(len(text) for _, text in documents) / 10
    )


def test_emits_each_similar_pair_of_distinct_sets_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 16)
    documents = sorted(
        row
        for row in make_adversarial_corpus()
        if row[0] is not None and shingles(row[1])
    )
    nodes = {frozenset(shingles(text)): doc_id for doc_id, text in reversed(documents)}
    pair_stats = [
        (*sorted((nodes[a], nodes[b])), len(a & b), len(a | b))
        for a, b in combinations(nodes, 2)
    ]
    edges, membership = similar_pairs(
        spark.createDataFrame(make_adversarial_corpus(), DOCS_SCHEMA)
    )
    assert rows(edges) == sort_rows(
        pair for pair in pair_stats if 4 * pair[2] >= 3 * pair[3]
    )
    assert rows(membership) == sort_rows(
        (doc_id, nodes[frozenset(shingles(text))]) for doc_id, text in documents
    )


def test_dedup_keeps_one_document_per_cluster(spark):
    long_text = generate_text("very long", 30_000)
    documents = [
        (1, replace_words(long_text, range(0, 30_000, 50))),
        (2, long_text[: len(long_text) // 2]),
        *make_edge_case_rows(),
    ]
    docs = add_conflicting_columns(spark.createDataFrame(documents, DOCS_SCHEMA))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df.select("doc_id")) == sort_rows(
        row[:1] for row in documents if row[0] != 9006
    )


def test_connected_components_of_permuted_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [*pairwise(path), *((200, leaf) for leaf in range(100, 130)), (300, 300)]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 130), 200)
    ]
    assert rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ) == sort_rows(expected)


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=Fraction(0))
