import os
import random
import re
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import suffix_dedup
from tallymill.llm.induced_sort import sort_suffixes
from tallymill.llm.spill import ScratchSpace, SpillQueue
from tallymill.llm.suffix_dedup import remove_repeated_spans
from tests.helpers import sort_rows
from tests.llm.made_up import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    replace_words,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def spill_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("spill"))


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=30),
    st.integers(1, 4),
    st.integers(1, 300),
    st.booleans(),
)
def test_suffix_array_and_lcps(spill_folder, pattern, n_repeats, max_lcp, low_memory):
    text = bytes(pattern * n_repeats + [0])
    scratch = ScratchSpace(spill_folder, 512 if low_memory else 2**20)
    suffix_array, lcps = sort_suffixes(
        np.frombuffer(text, np.uint8), 4, max_lcp, scratch
    )
    suffixes = sorted(text[start:] for start in range(len(text)))
    assert [text[start:] for start in suffix_array] == suffixes
    assert lcps.tolist() == [
        0,
        *(min(len(os.path.commonprefix(pair)), max_lcp) for pair in pairwise(suffixes)),
        0,
    ]


def test_spill_queue_is_stable_and_reuses_pages(tmp_path):
    records = np.zeros(400, [("key", np.int32), ("number", np.int32)])
    records["number"], dequeued = np.arange(400), []
    with (tmp_path / "queue").open("w+b") as file:
        queue = SpillQueue(records.dtype, np.array([0, 3, 4, 9]), file, 64)
        queue.push(records)
        while len(front := queue.front()):
            batch = queue.take(
                min(front["key"].searchsorted(front["key"][0], "right"), 50)
            ).copy()
            dequeued += batch.tolist()
            batch["key"] += 1
            queue.push(batch[batch["key"] < 20])
        assert file.seek(0, os.SEEK_END) <= records.nbytes
    assert dequeued == [(key, number) for key in range(20) for number in range(400)]


def test_external_sort_peak_memory_is_below_suffix_array_size(spill_folder):
    text = np.frombuffer((generate_text(1, 20_000) * 2).encode() + b"\0", np.uint8)
    expected = sort_suffixes(text, 256, 400, ScratchSpace(None))
    tracemalloc.start()
    actual = sort_suffixes(text, 256, 400, ScratchSpace(spill_folder, 2**16))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        all(map(np.array_equal, actual, expected))
        and peak < expected[0].nbytes
        and not os.listdir(spill_folder)
    )


def brute_force_dedup(documents, min_length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    counts = Counter(
        data[start : start + min_length]
        for _, data in texts
        for start in range(len(data) - min_length + 1)
    )
    for doc_id, data in texts:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if counts[data[start : start + min_length]] > 1:
                duplicate_mask[start : start + min_length] = b"x" * min_length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )


def assert_matches_brute_force(spark, documents, min_length):
    actual = remove_repeated_spans(
        add_conflicting_columns(spark.createDataFrame(documents, DOCS_SCHEMA)),
        min_length,
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in actual
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(documents, min_length))


def test_handles_min_length_boundary_overlaps_and_edge_case_rows(spark):
    base = generate_text("plain", 500).replace("é", "e")
    texts = [
        f"<{base[:399]}>",
        f"[{base[:399]}]",
        f"<{base[500:900]}>",
        base[500:900],
        "a" * 400,
        "b" * 401,
    ]
    texts += [
        "cd" * 200 + "c",
        "ef" * 201,
        "é" + base[1000:1450] + "é",
        "©" + base[1000:1450] + "è",
        "gh " * 4000,
    ]
    texts += [
        base[2000:2250],
        base[2250:2500],
        base[2000:2500],
        f"{base[3000:3500]} and {base[3000:3500]}",
    ]
    texts += [replace_words(generate_text("very long", 3000), range(0, 3000, 70))]
    assert_matches_brute_force(spark, [*enumerate(texts), *make_edge_case_rows()], 400)


def test_splitting_skewed_anchors_matches_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MAX_OCCURRENCES", 4)
    monkeypatch.setattr(suffix_dedup, "HOME_WINDOWS", 16)
    rng = random.Random(3)
    texts = [
        replace_words(generate_text("crowd", 30), rng.sample(range(30), 3), n % 9)
        for n in range(40)
    ]
    texts += [
        f"{generate_text(n, 6)} {generate_text('passage', 9)} {generate_text(-n, 6)}"
        for n in range(40)
    ]
    texts += ["".join(rng.choices("ab", k=300)) for _ in range(20)]
    assert_matches_brute_force(spark, list(enumerate(texts + texts[:5])), 20)
