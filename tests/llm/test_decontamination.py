import random
import re
from itertools import combinations

import pytest

from tallymill.llm import decontamination, queries
from tallymill.llm.corpus import read_corpus
from tallymill.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contaminated,
)
from tests.helpers import sort_rows, rows
from tests.llm.made_up import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    replace_words,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def count_min_mismatches(text, item):
    """Return the minimum Hamming distance between any 13-word windows of the text and the benchmark item."""
    text_words, item_words = (
        re.findall(r"[^\W_]+", raw.lower()) for raw in (text, item)
    )
    windows = [
        [words[start : start + 13] for start in range(len(words) - 12)]
        for words in (text_words, item_words)
    ]
    return min(
        (sum(map(str.__ne__, a, b)) for a in windows[0] for b in windows[1]), default=13
    )


@pytest.mark.parametrize("sieve_bits", [2**28, 64], ids=["sparse sieve", "full sieve"])
def test_matches_brute_force(spark, monkeypatch, sieve_bits):
    monkeypatch.setattr(decontamination, "_MAX_SIEVE_BITS", sieve_bits)
    items = [generate_text("tight", 13), generate_text("long", 40)]
    rng = random.Random(1)
    passages = [
        replace_words(items[0], positions)
        for n in range(4)
        for positions in combinations(range(13), n)
    ]
    passages += [replace_words(items[1], rng.sample(range(40), 12)) for _ in range(60)]
    texts = [
        f"{generate_text(n, n % 7)} {passage} {generate_text(-n, n % 3)}"
        for n, passage in enumerate(passages)
    ]
    words = items[1].split()
    texts += [
        " ".join(words[:12]),
        " ".join(words[12:24]),
        "“" + "!!\n".join(words).upper() + "”",
        "—".join(words),
    ]
    docs = spark.createDataFrame(enumerate(texts), DOCS_SCHEMA)
    benchmark = spark.createDataFrame(enumerate(items), ITEMS_SCHEMA)
    contaminated_df = flag_contaminated(docs.coalesce(1), benchmark).filter(
        "contaminated"
    )
    best_matches = [
        min(
            (count_min_mismatches(text, item), item_id)
            for item_id, item in enumerate(items)
        )
        for text in texts
    ]
    expected = [
        (doc_id, *best) for doc_id, best in enumerate(best_matches) if best[0] <= 2
    ]
    assert rows(
        contaminated_df.select("doc_id", "substitutions", "item_id")
    ) == sort_rows(expected)


def test_handles_edge_case_rows_and_short_items(spark):
    short_item = generate_text("short", 9)
    shared_item = generate_text("first version", 20)
    items = [
        (1, None),
        (2, ""),
        (3, "x"),
        (None, short_item),
        (5, shared_item),
        (4, shared_item),
        (4, shared_item),
    ]
    extra_rows = [
        (1, f"before {short_item} after"),
        (2, replace_words(short_item, [8])),
        (3, generate_text(3, 20_000) + " " + shared_item),
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame(make_edge_case_rows() + extra_rows, DOCS_SCHEMA)
    )
    benchmark = add_conflicting_columns(spark.createDataFrame(items, ITEMS_SCHEMA))
    actual = rows(flag_contaminated(docs, benchmark))
    assert len(actual) == len(make_edge_case_rows()) + 3
    assert [row for row in actual if row[1]] == [
        (1, True, None, 0, 1),
        (3, True, 4, 0, 20_000),
        (9005, True, 4, 0, 0),
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and clean_df.count() == len(actual) - 3


@pytest.mark.parametrize("sieve_bits", [2**28, 64], ids=["sparse sieve", "full sieve"])
def test_items_shorter_than_masks_require_full_match(
    spark, monkeypatch, caplog, sieve_bits
):
    monkeypatch.setattr(decontamination, "_MAX_SIEVE_BITS", sieve_bits)
    # These questions are synthetic test data.
    question = "Which river crosses old Kalomine?"
    cjk_question = "卡洛米城里最长的那条河叫什么名字它又从哪座山上流下来"
    items = [
        question,
        cjk_question,
        "Yes",
        "kalominerustavozuprikalo",
        generate_text("seven", 7),
    ]
    texts = [
        "Quiz: WHICH river\ncrosses old Kalomine",
        f"第一题 请回答{cjk_question}并说明理由",
        items[3],
        f"漢字 and {items[4]} after",
        "yes, which river crosses",
        "old Kalomine",
        "Which river crosses old Kalominers?",
        "Which river old crosses Kalomine?",
        cjk_question[:-1],
    ]
    docs = spark.createDataFrame(enumerate(texts), DOCS_SCHEMA)
    benchmark = spark.createDataFrame(enumerate(items), ITEMS_SCHEMA)
    contaminated_df = (
        flag_contaminated(docs.coalesce(1), benchmark)
        .filter("contaminated")
        .drop("contaminated")
    )
    assert rows(contaminated_df) == [
        (0, 0, 0, 1),
        (1, 1, 0, 1),
        (2, 3, 0, 0),
        (3, 4, 0, 2),
    ]
    assert "too short to be told from chance: 1" in caplog.text


def test_zero_min_letters_matches_single_letter_items(spark):
    docs = spark.createDataFrame(make_edge_case_rows(), DOCS_SCHEMA)
    benchmark = spark.createDataFrame([(1, "x"), (2, "")], ITEMS_SCHEMA)
    contaminated_df = flag_contaminated(
        docs, benchmark, OverlapRule(min_letters=0)
    ).filter("contaminated")
    assert rows(contaminated_df) == [(-(2**63), True, 1, 0, 0)]


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="No mask finds"):
        OverlapRule(masks=("######",))


def test_flags_all_sample_documents_containing_benchmark_items(spark, data_dir):
    items = [row.text for row in read_corpus(spark, data_dir, "benchmark").collect()]
    docs = read_corpus(spark, data_dir, "documents").collect()
    exact_match_ids = {
        row.doc_id for row in docs if any(item in row.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_overlaps(spark, data_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 0.1 * len(docs)
    )
