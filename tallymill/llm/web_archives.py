"""Read and write WACZ web archives: ZIP files with WARC members under archive/ and CDXJ indexes under indexes/.

Reading has two steps. First, the indexes are loaded into a DataFrame of byte ranges, which can be filtered as usual.
The ranges are then distributed across tasks, which read them directly from the ZIP files. Nothing is extracted, and
a large archive can be read in parallel. Files are opened through PyArrow, so any file system it supports works.
"""

import hashlib
import json
import posixpath
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    md5,
    regexp_replace,
    row_number,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.llm.batches import slice_batches
from tallymill.llm.corpus import resolve_local_path, or_empty, prepare_for_skew_join
from tallymill.llm.warc_records import (
    decode_record,
    encode_record,
    format_index_line,
    target_uri,
)
from tallymill.llm.zip_directory import (
    STORED,
    ArchiveError,
    list_members,
    iter_member_chunks,
)
from tallymill.sources.folders import Folder
from tallymill.sources.outputs import publish

# An archive's index is sorted in memory, so a task starts a new archive after this many records.
RECORDS_PER_ARCHIVE = 200_000
# Records are bucketed by start offset: each task range goes to one task, and each read range is fetched in one read.
TASK_RANGE_BYTES = 4 * 2**20
READ_RANGE_BYTES = 2**20

_WARC_NAME = "data.warc.gz"
_INDEX_SUFFIXES = (".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")
_ENTRIES_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "url": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.string(),
        "stated_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def find_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the file paths in a directory or glob as an ``archive`` column, without opening the files."""
    return (
        spark.read.format("binaryFile").load(path).select(col("path").alias("archive"))
    )


def read_index(archives: DataFrame) -> DataFrame:
    """Read the index of each ``archive``, returning each record's archive, url, and offset and length in the ZIP file.

    Null paths are skipped and duplicate paths are read once. Raises ``ArchiveError`` if an archive is corrupt,
    has no index or has deflated WARC members, since its records would otherwise be silently dropped.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            with _open_archive(archive) as file:
                entries = (
                    {"archive": archive, **entry} for entry in _iter_index_entries(file)
                )
                while entry_batch := list(islice(entries, 10_000)):
                    yield pa.RecordBatch.from_pylist(entry_batch, _ENTRIES_SCHEMA)

    paths = (
        archives.select("archive")
        .dropna()
        .repartition(_n_tasks(archives), "archive")
        .distinct()
    )
    return paths.mapInArrow(read_partition, from_arrow_schema(_ENTRIES_SCHEMA))


def read_records(entries: DataFrame) -> DataFrame:
    """Read the WARC record for each index entry.

    Returns record_id, record_type, url, page_id, refers_to, stated_digest and payload.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, archive_entries in groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter("archive"),
        ):
            with _open_archive(archive) as file:
                for _, range_entries in groupby(
                    archive_entries, lambda entry: entry["offset"] // READ_RANGE_BYTES
                ):
                    ranges = [
                        (entry["offset"], entry["offset"] + entry["length"])
                        for entry in range_entries
                    ]
                    base_offset = ranges[0][0]
                    data = file.read_at(
                        max(end for _, end in ranges) - base_offset, base_offset
                    )
                    records = [
                        decode_record(data[start - base_offset : end - base_offset])
                        for start, end in ranges
                    ]
                    yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)

    offset_bucket = expr(f"offset div {TASK_RANGE_BYTES}")
    partitioned = entries.select("archive", "offset", "length").repartition(
        _n_tasks(entries), "archive", offset_bucket
    )
    return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from a revisit's referenced response, or else from the record itself.

    The struct is null if the response is missing. ``records`` is scanned twice, so materialize it first.
    """
    originals = records.where(col("refers_to").isNull())
    originals = originals.select(
        col("record_id").alias("_holder"), struct(*columns).alias("original")
    )
    return records.join(
        originals, coalesce("refers_to", "record_id") == col("_holder"), "left"
    ).drop("_holder")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record per (``page_id``, ``url``, ``html``) row, and return the manifest of (archive, n_records).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ID becomes the
    response, and the rest, including duplicates of that row, become revisits. Null IDs sort lowest, null html is
    treated as empty, and a null URL becomes about:blank. Each task attempt writes to unique file names, and the
    manifest, stored in ``output_dir``, lists only the files from successful attempts.
    """
    target = Folder(pages.sparkSession, output_dir)
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    target.create()
    path = target.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "payload")
        )
        for first_row in rows:
            archive = f"{path}/{uuid.uuid4().hex}.wacz"
            n_records = _write_archive(
                archive,
                chain([first_row], islice(rows, RECORDS_PER_ARCHIVE - 1)),
                capture_time,
            )
            yield pa.record_batch({"archive": [archive], "n_records": [n_records]})

    manifest = _plan_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, "archive string, n_records long"
    )
    return publish(manifest.hint("rebalance"), f"{path}/manifest")


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign each page a record_id, and set refers_to for revisits.

    Payloads are shuffled by both digest and page ID, so that a heavily duplicated payload does not skew one task.
    """
    rows = pages.select(
        col("page_id").cast("long"),
        "url",
        or_empty("html").cast("binary").alias("payload"),
    )
    rows = rows.withColumn(
        "key", struct(sha2("payload", 256).alias("digest"), "page_id")
    )
    keys = rows.select("key").distinct().withColumn("digest", col("key.digest"))
    max_ids = keys.groupBy("digest").agg(F.max("key.page_id").alias("largest_id"))
    rows = rows.join(keys.join(prepare_for_skew_join(max_ids), "digest"), "key")
    rows = rows.withColumn(
        "copy", row_number().over(Window.partitionBy("key").orderBy("url"))
    )
    record_id = _record_id(col("page_id"), col("copy"))
    response_id = _record_id(col("largest_id"), lit(1))
    is_original = col("page_id").eqNullSafe(col("largest_id")) & (col("copy") == 1)
    refers_to = when(
        ~is_original & (F.length("payload") >= min_revisit_bytes), response_id
    )
    return rows.select(
        "page_id",
        "url",
        "payload",
        record_id.alias("record_id"),
        refers_to.alias("refers_to"),
    )


def _record_id(page_id: Column, copy_number: Column) -> Column:
    """Build a deterministic, name-based UUID, so that a revisit can derive its response's ID without a lookup."""
    hex_digest = md5(concat_ws("/", col("digest"), copy_number, page_id))
    return regexp_replace(
        hex_digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_archive(archive: str, pages: Iterable[dict], captured_at: datetime) -> int:
    index_lines, resources = [], []

    def encode_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            uri = target_uri(page["url"])
            record = encode_record(page, uri, captured_at)
            index_lines.append(
                format_index_line(uri, captured_at, _WARC_NAME, offset, len(record))
            )
            offset += len(record)
            yield record

    def write_member(
        package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]
    ) -> None:
        digest = hashlib.sha256()
        with package.open(name, "w", force_zip64=True) as member:
            for chunk in chunks:
                member.write(chunk)
                digest.update(chunk)
        size = package.getinfo(name).file_size
        base_name = posixpath.basename(name)
        resources.append(
            {
                "name": base_name,
                "path": name,
                "hash": f"sha256:{digest.hexdigest()}",
                "bytes": size,
            }
        )

    filesystem, path = _resolve_filesystem(archive)
    with filesystem.open_output_stream(
        path, buffer_size=READ_RANGE_BYTES
    ) as file, zipfile.ZipFile(file, "w") as package:
        write_member(package, f"archive/{_WARC_NAME}", encode_records())
        write_member(
            package, "indexes/index.cdxj", ["".join(sorted(index_lines)).encode()]
        )
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _iter_index_entries(file: pa.NativeFile) -> Iterator[dict]:
    members = list_members(file)
    warcs = {
        member.name.removeprefix("archive/"): member
        for member in members
        if member.method == STORED
    }
    indexes = [member for member in members if member.name.endswith(_INDEX_SUFFIXES)]
    if not indexes:
        raise ArchiveError("There is no CDXJ index.")
    for line in chain.from_iterable(
        _iter_lines(iter_member_chunks(file, index)) for index in indexes
    ):
        if line.strip() and not line.startswith(b"!"):
            fields = json.loads(line.split(b" ", 2)[-1])
            warc = warcs.get(fields["filename"])
            offset = int(fields["offset"])
            length = int(fields["length"])
            if warc is None or offset + length > warc.stored_size:
                raise ArchiveError(
                    f"{fields['filename']} is missing, deflated, or shorter than its index says."
                )
            yield {
                "url": fields.get("url"),
                "offset": warc.offset + offset,
                "length": length,
            }


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *complete_lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from complete_lines
    yield partial_line


@contextmanager
def _open_archive(archive: str) -> Iterator[pa.NativeFile]:
    filesystem, path = _resolve_filesystem(archive)
    with filesystem.open_input_file(path) as file:
        try:
            yield file
        except ArchiveError as error:
            raise ArchiveError(f"{archive}: {error}") from error


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    path = resolve_local_path(location)
    return (fs.LocalFileSystem(), path) if path else fs.FileSystem.from_uri(location)


def _n_tasks(df: DataFrame) -> int:
    # These rows are small but expensive to process, so an explicit count stops Spark from coalescing their partitions.
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
