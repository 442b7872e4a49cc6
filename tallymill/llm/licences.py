"""Licence detection by matching hashes of canonicalized text. No Python runs on the executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
)

from tallymill.llm.corpus import (
    materialize_lookup,
    or_empty,
    row_key,
    prepare_for_skew_join,
)
from tallymill.llm.licence_texts import default_catalogue

# Ordered from least to most restrictive.
LICENCE_FAMILIES = ("permissive", "copyleft", "restricted")

# Stems of the spelling variants that the SPDX matching guidelines treat as equivalent.
_EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analys": "analyz",
    "artefact": "artifact",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https:": "http:",
    "isation": "ization",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "logue": "log",
    "offence": "offense",
    "owner": "holder",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# The line prefix covers comment markers and bullets. A copyright line needs a year or a copyright sign, to avoid
# matching a sentence that happens to wrap before "copyright", and may be followed by "all rights reserved".
_LINE_PREFIX_PATTERN = r"\n[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_PATTERN = rf"(?:copyright:? *(?:\(c\)|©|\d{{4}}|[<\[])|©|\(c\) *\d{{4}})[^\n]*(?:{_LINE_PREFIX_PATTERN}all rights reserved)?"
_ITEM_NUMBER_PATTERN = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t]+\S)"


def canonicalize_lines(text: Column) -> Column:
    """Lowercase the text, strip copyright lines and list numbering, normalize spelling, and keep only letters,
    digits and line breaks."""
    normalized = regexp_replace(
        concat(lit("\n"), lower(text)),
        f"{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}|{_ITEM_NUMBER_PATTERN})",
        "\n",
    )
    for variant, standard in _EQUIVALENT_SPELLINGS.items():
        normalized = replace(normalized, lit(variant), lit(standard))
    return regexp_replace(normalized, r"[^a-z\p{L}\p{N}\n]+", "")


def _remove_line_breaks(lines: Column) -> Column:
    return replace(lines, lit("\n"), lit(""))


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Detect known licences in each (``doc_id``, ``text``) row.

    Returns doc_id, licences (sorted), family (the most restrictive one matched, or null) and is_licence.

    Documents are joined to the catalogue's (``licence``, ``family``, ``text``) rows on the SHA-256 of the canonical
    text, and a whole-document match sets ``is_licence``. Each paragraph and line is also looked up, to find notices
    in longer documents. Matching is exact after canonicalization: a single changed word prevents a match.

    Null or empty texts never match, and a text shared by several licences matches all of them. Each row is
    evaluated on its own text, even if its id is null or duplicated.
    """
    catalogue = default_catalogue(docs.sparkSession) if catalogue is None else catalogue
    licence_texts = catalogue.select(
        "licence",
        "family",
        _remove_line_breaks(canonicalize_lines(or_empty())).alias("unit"),
    )
    licence_texts = licence_texts.filter(
        (col("unit") != "") & col("licence").isNotNull()
    )
    lookup = materialize_lookup(
        licence_texts.select(
            sha2("unit", 256).alias("digest"), "licence", "family"
        ).distinct()
    )

    lines = col("lines")
    paragraphs = split(_remove_line_breaks(replace(lines, lit("\n\n"), lit(" "))), " ")
    units = array_distinct(
        concat(array(_remove_line_breaks(lines)), paragraphs, split(lines, "\n"))
    )
    canonical_docs = docs.select(
        row_key(), canonicalize_lines(or_empty()).alias("lines")
    )
    unit_hashes = transform(units, lambda unit: sha2(unit, 256))
    digests = canonical_docs.select(
        "row_key", posexplode(unit_hashes).alias("place", "digest")
    )
    family_rank = array_position(lit(list(LICENCE_FAMILIES)), col("family"))
    matches = (
        digests.join(lookup, "digest")
        .groupBy("row_key")
        .agg(
            sort_array(collect_set("licence")).alias("licences"),
            F.max(struct(family_rank, "family")).family.alias("family"),
            (F.min("place") == 0).alias("is_licence"),
        )
    )
    joined = docs.select("doc_id", row_key()).join(
        prepare_for_skew_join(matches), "row_key", "left"
    )
    licences = coalesce("licences", array().cast("array<string>")).alias("licences")
    return joined.select(
        "doc_id",
        licences,
        "family",
        coalesce("is_licence", lit(False)).alias("is_licence"),
    )
