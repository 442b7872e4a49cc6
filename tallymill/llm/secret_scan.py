"""Secret scanning: broad regexes find candidates, and a random forest filters out false positives.

A *finding* is a candidate ``value`` with the ``path`` of its document and the text just ``before`` and ``after`` it.
Candidates, features and scores are all computed in the JVM.
"""

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    concat,
    desc,
    explode,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    struct,
    transform,
    xxhash64,
)

from tallymill.llm.corpus import or_empty, row_key
from tallymill.operators.execution import materialise

CANDIDATE_PATTERN = "|".join(
    [
        # A quoted value in an assignment.
        r"""(?<=["'])(?<=[=:>] ?["'])[^\s"']{6,}+(?=["'])""",
        # The password in a URL.
        r"(?<=:)(?<=://[^\s:/@]{1,40}:)[^\s/@]{4,}+(?=@)",
        # A long key- or token-like string with at least one digit and one letter.
        r"(?<![\w+/-])(?=[\w+/-]{16})(?=[A-Za-z_+/-]*+\d)(?=[\d_+/-]*+[A-Za-z])[\w+/-]++={0,2}",
    ]
)
# Every candidate contains or is adjacent to one of these characters, which are much cheaper to search for.
_PREFILTER_PATTERN = r"""[0-9"'@]"""

# Words that are common in identifiers and placeholders but not in random keys.
DICTIONARY = """
abc access account admin and api app auth base build cache change client code com config content data database debug
default demo dev dummy enter env error example fake false field file foo for handler here hidden host image index input
insert item key list local login main manager model module my name new node none not null number object option pass
password path placeholder private prod project public qwerty real redacted release replace request response root sample
secret server service session some string table temp test text the this todo token true type unknown update user value
version with xxx your
""".split()

_CONTEXT_CHARS = 60
_NEIGHBOUR_WORDS = 3
_FINDING_COLUMNS = ("path", "before", "value", "after")


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Extract candidate secrets from (``doc_id``, ``text``) rows.

    Returns one row per candidate: doc_id, start (0-based character offset), path, before, value and after.

    Null texts yield no candidates, and a null path is treated as empty. Rows with the same id, text and path are
    deduplicated.
    """
    texts = docs.select("doc_id", row_key(), or_empty(path_col).alias("path"), "text")
    texts = texts.filter(
        F.col("text").rlike(_PREFILTER_PATTERN) & F.col("text").rlike(CANDIDATE_PATTERN)
    )
    values = regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0)
    gaps = split("text", CANDIDATE_PATTERN)
    split_texts = texts.withColumns({"values": values, "gaps": gaps})
    candidate_structs = transform(
        "values",
        lambda value, idx: struct(
            idx.alias("number"),
            length(F.col("gaps")[idx]).alias("skipped"),
            right(F.col("gaps")[idx], lit(_CONTEXT_CHARS)).alias("before"),
            value.alias("value"),
            left(F.col("gaps")[idx + 1], lit(_CONTEXT_CHARS)).alias("after"),
        ),
    )
    candidates = split_texts.select(
        "doc_id", "row_key", "path", inline(candidate_structs)
    ).distinct()
    end = F.sum(F.col("skipped") + length("value")).over(
        Window.partitionBy("row_key", "path").orderBy("number")
    )
    return candidates.select(
        "doc_id", (end - length("value")).alias("start"), *_FINDING_COLUMNS
    )


@dataclass(frozen=True)
class SecretFilter:
    """A random forest and its vocabulary of path and context words. If ``forest`` is None, nothing is filtered out."""

    forest: RandomForestClassificationModel | None
    vocabulary: tuple[str, ...]

    def score(self, findings: DataFrame) -> DataFrame:
        """Add a ``probability`` column with the predicted probability that each finding is a real secret."""
        if self.forest is None:
            return findings.withColumn("probability", lit(1.0))
        scored = self.forest.transform(
            _with_features(findings.drop("probability"), self.vocabulary)
        )
        return scored.select(
            "finding.*", vector_to_array(F.col("probability"))[1].alias("probability")
        )


def train_secret_filter(
    findings: DataFrame,
    max_findings: int = 20_000,
    n_words: int = 96,
    n_trees: int = 40,
    max_depth: int = 10,
    seed: int = 123,
) -> SecretFilter:
    """Train the random forest on findings labelled with a boolean ``is_secret``.

    The training sample is the ``max_findings`` rows with the smallest hashes. The features are ``value_features``
    plus binary indicators for the ``n_words`` most frequent path and context words.

    Unlabelled findings and duplicates are dropped, and null strings are treated as empty. Unless both classes are
    present, no model is trained and the returned filter keeps every finding.
    """
    labelled = (
        findings.filter(F.col("is_secret").isNotNull())
        .select(*map(or_empty, _FINDING_COLUMNS), "is_secret")
        .distinct()
    )
    sample = materialise(
        labelled.orderBy(xxhash64(lit(seed), *labelled.columns)).limit(max_findings)
    )
    if sample.select("is_secret").distinct().count() < 2:
        return SecretFilter(None, ())
    word_counts = (
        sample.select(explode(_context_words()).alias("word")).groupBy("word").count()
    )
    vocabulary = tuple(
        row.word for row in word_counts.orderBy(desc("count"), "word").take(n_words)
    )
    examples = _with_features(sample, vocabulary).selectExpr(
        "features", "double(finding.is_secret) as label"
    )
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    return SecretFilter(forest.fit(materialise(examples)), vocabulary)


def scan_secrets(
    docs: DataFrame,
    secret_filter: SecretFilter,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return doc_id, start, length, probability and is_secret for each candidate, omitting the value itself."""
    scored = secret_filter.score(find_candidates(docs, path_col))
    is_secret = (F.col("probability") >= threshold).alias("is_secret")
    return scored.select(
        "doc_id",
        "start",
        length("value").cast("long").alias("length"),
        "probability",
        is_secret,
    )


def value_features(value: Column) -> dict[str, Column]:
    """Return a value's length, plus its character transition counts and dictionary coverage normalized by length."""
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    counts = {
        "lower_to_upper": regexp_count(value, lit("[a-z](?=[A-Z])")),
        "upper_to_lower": regexp_count(value, lit("[A-Z](?=[a-z])")),
        "letter_to_digit": regexp_count(value, lit(r"[A-Za-z](?=\d)")),
        "digit_to_letter": regexp_count(value, lit(r"\d(?=[A-Za-z])")),
        "digit_to_digit": regexp_count(value, lit(r"\d(?=\d)")),
        "to_separator": regexp_count(value, lit(".(?=[-_./])")),
        "to_symbol": regexp_count(value, lit(r".(?=[^\w./-])")),
        "to_same": regexp_count(value, lit(r"(.)(?=\1)")),
        "dictionary_coverage": length(value)
        - length(regexp_replace(value, f"(?i){dictionary_pattern}", "")),
    }
    return {"length": length(value)} | {
        name: n / greatest(length(value), lit(1)) for name, n in counts.items()
    }


def _context_words() -> Column:
    """Return the distinct words in the path and around the value, each prefixed with its source column name."""

    def tokenise(col_name: str) -> Column:
        return regexp_extract_all(lower(or_empty(col_name)), lit(r"\p{L}+"), 0)

    def add_prefix(prefix: str, tokens: Column) -> Column:
        return transform(tokens, lambda word: concat(lit(prefix), word))

    before = F.slice(reverse(tokenise("before")), 1, _NEIGHBOUR_WORDS)
    after = F.slice(tokenise("after"), 1, _NEIGHBOUR_WORDS)
    words = concat(
        add_prefix("path:", tokenise("path")),
        add_prefix("before:", before),
        add_prefix("after:", after),
    )
    return array_distinct(words)


def _with_features(findings: DataFrame, vocabulary: tuple[str, ...]) -> DataFrame:
    """Return two columns: ``finding``, a struct of the input columns, and the ``features`` vector."""
    inputs = findings.select(
        struct("*").alias("finding"), or_empty("value"), _context_words().alias("words")
    )
    feature_cols = [
        *value_features(F.col("value")).values(),
        *(array_contains("words", word) for word in vocabulary),
    ]
    features = array_to_vector(array(*[col.cast("double") for col in feature_cols]))
    return inputs.select("finding", features.alias("features"))
