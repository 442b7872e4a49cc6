"""Tests for secret scanning. All keys and passwords in this file are synthetic."""

import random
import string

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallymill.llm.secret_scan import (
    find_candidates,
    scan_secrets,
    train_secret_filter,
    value_features,
)
from tests.helpers import sort_rows, rows
from tests.llm.made_up import (
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

DOCS_SCHEMA = "doc_id long, text string, source string"
LABELLED_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)


def make_labelled_findings(seeds):
    """For each seed, yield a true secret and a false positive differing in only one of context, path or value."""
    for seed in seeds:
        rng = random.Random(seed)
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        words = generate_text(seed, 2)
        yield "app/settings.py", f'{words} token = "', key, '" end', True
        yield rng.choice(
            [
                ("app/settings.py", f'{words} checksum = "', key, '" end', False),
                ("tests/settings.py", f'{words} token = "', key, '" end', False),
                (
                    "app/settings.py",
                    f'{words} token = "',
                    f"your_example_token_here{seed}",
                    '" end',
                    False,
                ),
            ]
        )


def test_finds_candidate_values_and_offsets(spark):
    key = "Zq3" * 8
    text = f"é\U0001f600 {key}, pwd: 'hunter22' db://me:s3cret@host {'1' * 16} {'a' * 30} {generate_text(1, 20_000)} {key}=="
    documents = [
        (1, text, None),
        (1, text, None),
        (None, key, "a"),
        *((*row, "a") for row in make_edge_case_rows()),
    ]
    candidates_df = find_candidates(
        add_conflicting_columns(spark.createDataFrame(documents, DOCS_SCHEMA))
    )
    expected = [
        (1, text.index(value), value)
        for value in (key, "hunter22", "s3cret", f"{key}==")
    ] + [(None, 0, key)]
    assert rows(candidates_df.select("doc_id", "start", "value")) == sort_rows(expected)


def test_value_features(spark):
    features = (
        spark.range(1)
        .withColumns(value_features(lit("myKey_99z!")))
        .drop("id")
        .first()
        .asDict()
    )
    assert features == dict.fromkeys(features, 0.1) | {
        "length": 10,
        "letter_to_digit": 0,
        "dictionary_coverage": 0.5,
    }


def test_held_out_false_positives_are_removed(spark):
    edge_case_rows = [(None, None, None, None, False), ("a", "b", "c", "d", None)]
    labelled = add_conflicting_columns(
        spark.createDataFrame(
            [*make_labelled_findings(range(400)), *edge_case_rows, *edge_case_rows],
            LABELLED_SCHEMA,
        )
    )
    held_out = list(make_labelled_findings(range(400, 500)))
    docs = spark.createDataFrame(
        [(n, "".join(row[1:4]), row[0]) for n, row in enumerate(held_out)], DOCS_SCHEMA
    )
    findings = scan_secrets(
        docs, train_secret_filter(labelled, max_findings=700, n_words=16)
    ).collect()
    assert (
        len(findings) == len(held_out)
        and np.mean([row.is_secret == held_out[row.doc_id][4] for row in findings])
        > 0.97
    )


@pytest.mark.parametrize(
    "known", [[], [("a", "b", "c", "d", False)]], ids=["no labels", "one label"]
)
def test_keeps_all_candidates_when_training_data_lacks_a_class(spark, known):
    docs = spark.createDataFrame([(1, 'a = "placeholder"', None)], DOCS_SCHEMA)
    secret_filter = train_secret_filter(spark.createDataFrame(known, LABELLED_SCHEMA))
    assert rows(scan_secrets(docs, secret_filter)) == [(1, 5, 11, 1.0, True)]
