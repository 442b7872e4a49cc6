from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm import packing, tokens
from tallymill.llm.bin_genetics import Island
from tallymill.llm.corpus import read_corpus
from tallymill.llm.packing import EvolutionConfig, assemble_sequences, pack_documents
from tallymill.llm.tokens import BatchEncoder, default_vocabulary
from tests.helpers import sort_rows
from tests.llm.made_up import DOCS_SCHEMA, make_edge_case_rows, add_conflicting_columns

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "the",
    "É",
    "é",
    "'s",
    "'",
    ".",
    ",",
    "!",
    "1",
    " ",
    " ",
    "<|endoftext|>",
    "漢",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_vocabulary())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = Path(default_vocabulary()).with_name(request.param).read_text()
    return Tokenizer.from_str(tokenizer_json), BatchEncoder(tokenizer_json)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
@example(["ends in blank lines\n\n", "next"])
def test_token_ids_match_reference_tokenizer(both_encoders, texts):
    reference, encoder = both_encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected


def test_word_cache_eviction_preserves_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED", 3)
    encoder = BatchEncoder(tokenizer.to_str())
    for text in ("one two", "two three four five", "five one two"):
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=60), st.integers(0, 9))
def test_initial_and_crossover_packings_are_feasible(sizes, seed):
    island = Island(
        np.array(sorted(sizes, reverse=True)), 20, np.random.default_rng(seed)
    )
    parents = island.founders(2)
    for bins in (
        *parents,
        island.crossover(*parents),
        island.crossover(*parents[::-1]),
    ):
        assert (
            len(bins) == len(sizes)
            and 0 < island.loads(bins).min()
            and island.loads(bins).max() <= 20
        )


def test_evolution_improves_on_initial_population():
    sizes = np.sort(np.random.default_rng(1).integers(20, 101, 250))[::-1]
    island = Island(sizes, 150, np.random.default_rng(2))
    initial_population = island.founders(6)
    best = island.evolve(initial_population, 6, 300)[0]
    assert (
        island.cost(best) < min(map(island.cost, initial_population))
        or island.cost(best)[0] == island.fewest_bins
    )
    assert island.cost(best)[0] < island.cost(initial_population[0])[0]


def test_best_packing_migrates_to_next_island():
    initial_state = pa.table(
        {"shard": [0], "island": [2], "sizes": [[7, 6, 5, 4, 4, 3, 3, 3]]}
    )
    *population, migrant = packing._make_epoch_fn(0, 12, EvolutionConfig())(
        initial_state
    ).to_pylist()
    assert migrant["island"] == 0 and {row["island"] for row in population} == {2}
    assert migrant["cost"] == min(row["cost"] for row in population)


def assert_packed(chunks, documents, tokenizer, capacity):
    """Validate each chunk's tokens and offsets, and return the number of sequences."""
    expected = []
    for doc_id, text in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )
    assert sort_rows((*row[:4], bytes(row.token_ids)) for row in chunks) == sort_rows(
        expected
    )
    sequence_lengths = defaultdict(int)
    for row in sorted(chunks, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_handles_edge_case_rows(spark, tokenizer):
    documents = [
        *make_edge_case_rows(),
        (1, " a" * 63),
        (2, " a" * 64),
        (3, " a" * 127),
    ]
    docs = add_conflicting_columns(spark.createDataFrame(documents, DOCS_SCHEMA))
    packed_df = pack_documents(docs, capacity=64)
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert assert_packed(chunks, documents, tokenizer, 64) == len(sequences)
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert sequence.token_ids[4 * chunk.offset :].startswith(chunk.token_ids)
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_sharded_packing_is_within_tolerance_of_global_best_fit(
    spark, data_dir, tokenizer, as_if_large
):
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    chunks = pack_documents(docs, evolution=EvolutionConfig(shard_size=400)).collect()
    unsharded = Island(
        np.sort([row.length for row in chunks])[::-1], 1024, np.random.default_rng(0)
    )
    assert (
        assert_packed(chunks, docs.collect(), tokenizer, 1024)
        <= 1.005 * unsharded.cost(unsharded.founders(1)[0])[0]
    )
