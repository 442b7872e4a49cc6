"""Helpers for generating small synthetic test corpora."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tallymill.llm.corpus import SCHEMAS

DOCS_SCHEMA = "doc_id long, text string"


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ne", "ru", "sta", "vo", "é", "zu", "pri"),
):
    """Generate random synthetic words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(n_words)
    )


def replace_words(text, indices, prefix="changed"):
    """Replace the word at each given index with the prefix followed by that index."""
    return " ".join(
        f"{prefix}{i}" if i in indices else word
        for i, word in enumerate(text.split(" "))
    )


def make_edge_case_rows():
    """Return (doc_id, text) edge cases: nulls, blanks, special characters, long text, and duplicate IDs and rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (None, generate_text("no id", 90)),
        (None, None),
        (9004, generate_text("twice", 90)),
        (9004, generate_text("twice", 90)),
        (9005, generate_text("first version", 70)),
        (9005, generate_text("second version", 70)),
        (9006, generate_text("very long", 30_000)),
        (9007, "nul\x00byte \U0001f600 İstanbul ǅ ß   漢字"),
        (-(2**63), "x"),
        (2**63 - 1, "12345 !!!"),
    ]


def add_conflicting_columns(df):
    """Add columns whose names collide with those the operators use internally."""
    names = "row_key digest file row score lang_pred node cell tile seed length offset kept part rank start _piece"
    return df.selectExpr("*", *[f"'mine' as `{name}`" for name in names.split()])


def write_corpus(output_dir, **tables):
    """Write the corpus tables as Parquet. Omitted tables are empty, and short rows are padded with nulls."""
    for name, schema in SCHEMAS.items():
        fields = [field.split() for field in schema.split(", ")]
        arrow_schema = pa.schema(
            {
                column: pa.int64() if dtype == "bigint" else pa.string()
                for column, dtype in fields
            }
        )
        records = [
            dict(zip(arrow_schema.names, row, strict=False))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
