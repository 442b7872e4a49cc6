"""Schemas and readers for the input tables, each stored as a ``<name>.parquet`` file or directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallymill.sources.folders import Folder

N_FEATURES = 128

LINES_SCHEMA = "file_name string, line string"
RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
TAGS_SCHEMA = "user_id bigint, movie_id bigint, tag string, tagged_at bigint"
CHALLENGES_SCHEMA = "row_id bigint, " + ", ".join(
    f"c{index} int" for index in range(N_FEATURES + 1)
)

SCHEMAS = {
    "access_log": LINES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "tag_lines": LINES_SCHEMA,
    "challenge_lines": LINES_SCHEMA,
    "movie_ratings": RATINGS_SCHEMA,
    "movie_tags": TAGS_SCHEMA,
    "challenge_train": CHALLENGES_SCHEMA,
    "challenge_test": CHALLENGES_SCHEMA,
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# A backlog is processed in micro-batches of this size, so at most one is reprocessed after a failure.
MAX_BATCH_BYTES = 2**40
# By default Spark skips files more than a week older than the newest file, which is common in a backfill.
MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in ``data_dir`` as a stream."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream a Parquet file or directory in place: existing data first, then new files as they arrive."""
    # The file stream source accepts only a directory or a glob, so wrap a single file's name in a glob.
    location = Folder(spark, path)
    source_path = (
        location.path
        if location.is_directory()
        else re.sub(r"[^/]+$", r"{\g<0>}", location.path)
    )
    return create_file_stream_reader(spark).schema(schema).parquet(source_path)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that processes every file once, regardless of its age on arrival."""
    return spark.readStream.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge=MAX_FILE_AGE
    )
