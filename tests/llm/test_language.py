import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import queries
from tallymill.llm.batches import byte_view
from tallymill.llm.context_tree import byte_ngrams, code_lengths, build_tree
from tallymill.llm.corpus import read_corpus
from tallymill.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_languages,
)
from tests.llm.made_up import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
OTHER_SYLLABLES = ("sch", "ung", "ä", "ber", "ig")


def extract_ngrams(texts, order):
    return byte_ngrams(*byte_view(pa.array(texts)), order)


def compute_reference_code_length(train_texts, text, order):
    """Compute the code length in bits, byte by byte, using PPM escape method C with exclusion."""
    context_counts = defaultdict(Counter)
    for padded in (b"\xff" * order + train_text.encode() for train_text in train_texts):
        for pos in range(order, len(padded)):
            for depth in range(order + 1):
                context_counts[padded[pos - depth : pos]][padded[pos]] += 1
    padded, bits = b"\xff" * order + text.encode(), 0.0
    for pos in range(order, len(padded)):
        excluded = set()
        for depth in range(order, -1, -1):
            counts = {
                byte: n
                for byte, n in context_counts[padded[pos - depth : pos]].items()
                if byte not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(padded[pos], len(counts))
                    / (sum(counts.values()) + len(counts))
                )
            if padded[pos] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@settings(deadline=None)
@given(
    st.lists(st.text("abé ", min_size=1), min_size=1),
    st.text("abcé "),
    st.integers(0, 6),
)
def test_code_lengths_match_reference(train_texts, text, order):
    tree = build_tree(
        *np.unique(extract_ngrams(train_texts, order), return_counts=True), order
    )
    assert code_lengths(tree, extract_ngrams([text], order)).sum() == pytest.approx(
        compute_reference_code_length(train_texts, text, order)
    )


@pytest.mark.parametrize("context", [b"ra", b"xa", b"xy"])
def test_probabilities_sum_to_one(context):
    tree = build_tree(
        *np.unique(extract_ngrams(["abracadabra"], 2), return_counts=True), 2
    )
    assert np.exp2(
        -code_lengths(tree, int.from_bytes(context) * 256 + np.arange(256))
    ).sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(1, 300), "aa"),
        (generate_text(2, 300, OTHER_SYLLABLES), "bb"),
        (None, "cc"),
        ("", "cc"),
        ("what", None),
    ]
    return spark.createDataFrame(rows, LABELLED_SCHEMA)


def test_handles_edge_case_rows(spark, labelled):
    model = train_languages(labelled)
    dominant_suffix_text = (
        generate_text(3, 50) + " " + generate_text(4, 3000, OTHER_SYLLABLES)
    )
    docs = add_conflicting_columns(
        spark.createDataFrame(
            [*make_edge_case_rows(), (1, dominant_suffix_text)], DOCS_SCHEMA
        )
    )
    predictions = identify_languages(docs, model).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert (
        list(model.trees) == ["aa", "bb"]
        and len(predictions) == len(make_edge_case_rows()) + 1
    )
    assert {by_id[key][2:] for key in (9001, 9002, 9003, 2**63 - 1)} == {
        ("und", 0.0, None)
    }
    assert (by_id[9006].lang_pred, by_id[1].lang_pred) == ("aa", "bb") and all(
        0 <= row.score <= 1 for row in predictions
    )
    filtered_df = filter_by_language_score(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.count() == len(predictions) - 5
    )


def test_tie_breaking_and_max_entries_limit(spark):
    model = train_languages(
        spark.createDataFrame(
            [(generate_text(1, 99), lang) for lang in "ba"], LABELLED_SCHEMA
        ),
        max_entries=40,
    )
    assert [len(tree[-1].grams) for tree in model.trees.values()] == [20, 20]
    assert identify_languages(
        spark.createDataFrame([(1, "kalo")], DOCS_SCHEMA), model
    ).first()[2:4] == ("a", 0.5)


def test_retains_all_counts_above_one_million_ngrams(spark):
    # Synthetic data: random characters, so that nearly every n-gram is unique.
    noise = (
        np.random.default_rng(1)
        .integers(33, 127, 1_100_000, np.uint8)
        .tobytes()
        .decode()
    )
    deepest_level = train_languages(
        spark.createDataFrame([(noise, "a")], LABELLED_SCHEMA)
    ).trees["a"][-1]
    assert len(deepest_level.grams) > 1_000_000 and deepest_level.counts.sum() == len(
        noise
    )


def test_no_pruning_when_total_equals_max_entries(spark):
    texts = {"a": generate_text(1, 300), "b": "ung"}
    sizes = [len(set(extract_ngrams([text], 3))) for text in texts.values()]
    model = train_languages(
        spark.createDataFrame(zip(texts.values(), texts), LABELLED_SCHEMA),
        max_entries=sum(sizes),
    )
    assert [len(tree[-1].grams) for tree in model.trees.values()] == sizes


@pytest.mark.parametrize("order", [0, 3])
def test_pruning_preserves_lower_orders_and_retained_ngram_code_lengths(spark, order):
    text = generate_text(1, 300) + " Q"
    unpruned = build_tree(
        *np.unique(extract_ngrams([text], order), return_counts=True), order
    )
    pruned = train_languages(
        spark.createDataFrame([(text, "a")], LABELLED_SCHEMA), order, max_entries=12
    ).trees["a"]
    retained_ngrams = pruned[-1].grams
    np.testing.assert_equal(pruned[:-1], unpruned[:-1])
    assert len(retained_ngrams) == 12 and code_lengths(
        pruned, retained_ngrams
    ) == pytest.approx(code_lengths(unpruned, retained_ngrams))
    for context in unpruned[-1].contexts:
        assert np.exp2(
            -code_lengths(pruned, context * 256 + np.arange(256))
        ).sum() == pytest.approx(1)


def test_empty_training_set_predicts_undetermined(spark, labelled):
    model = train_languages(labelled.limit(0))
    assert (
        identify_languages(spark.createDataFrame([(1, "kalo")], DOCS_SCHEMA), model)
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, data_dir):
    predictions_df = queries.predicted_languages(spark, data_dir).join(
        read_corpus(spark, data_dir, "documents"), "doc_id"
    )
    is_correct = [
        row.lang == row.lang_pred
        for row in predictions_df.filter("held_out")
        .select("lang", "lang_pred")
        .collect()
    ]
    assert len(is_correct) > 150 and np.mean(is_correct) > 0.98
