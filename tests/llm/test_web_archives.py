import gzip
import io
import json
import zipfile
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest

from tallymill.llm import web_archives
from tallymill.llm.warc_records import decode_record
from tallymill.llm.web_archives import (
    find_archives,
    read_index,
    read_records,
    resolve_revisits,
    write_archives,
)
from tallymill.llm.zip_directory import ArchiveError, list_members, iter_member_chunks
from tests.helpers import sort_rows, rows
from tests.llm.made_up import generate_text, add_conflicting_columns

# Synthetic pages. One payload mimics a WARC record boundary.
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (3, "http://b.example/ä b\r\nWARC-Type: forged", "<p>same</p>"),
    (3, "http://b.example/", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (4, "", None),
    (5, "http://c.example/", ""),
    (6, "http://c.example/x", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00漢"),
    (-7, "http://c.example/long", generate_text(1, 300_000)),
    (None, "http://d.example/", "no id"),
]


def make_zip_archive(members, comment=b""):
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        archive.comment = comment
        for name, data, method in members:
            archive.writestr(name, data, method)
    return buffer.getvalue()


def record(url, body):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: {url}\r\nContent-Length: {len(body)}"
    return f"{header}\r\n\r\n{body}\r\n\r\n".encode()


def index(filename, records):
    offsets = accumulate(map(len, records.values()), initial=0)
    entries = [
        {
            "url": url,
            "filename": filename,
            "offset": str(offset),
            "length": str(len(data)),
        }
        for (url, data), offset in zip(records.items(), offsets, strict=False)
    ]
    return "\n".join(
        f"key 20240101000000 {json.dumps(entry)}" for entry in entries
    ).encode()


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 40], ids=["plain", "zip64"])
def test_zip_directory_matches_standard_library(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    members = [
        ("a", b"x" * 99, 0),
        ("ü/b", generate_text(1, 99).encode(), 8),
        ("empty", b"", 0),
        ("c", b"PK\x05\x06" * 9, 0),
    ]
    data = make_zip_archive(
        members,
        comment=b"PK\x05\x06 in a comment that is long enough to pass for a record",
    )
    file = pa.BufferReader(data)
    assert (b"PK\x06\x06" in data) == (limit == 40)
    assert [
        (member.name, b"".join(iter_member_chunks(file, member)), member.method)
        for member in list_members(file)
    ] == members


def test_malformed_archives_and_records_raise_archive_error():
    records = {"u": record("u", "body")}
    index_member = ("indexes/i.cdxj", index("w.warc", records), 0)
    valid_zip = make_zip_archive([("archive/w.warc", records["u"], 0), index_member])
    for data in (
        b"",
        valid_zip[:-5],
        valid_zip[10:],
        make_zip_archive([]),
        make_zip_archive([("archive/w.warc", records["u"], 8), index_member]),
    ):
        with pytest.raises(ArchiveError):
            list(web_archives._iter_index_entries(pa.BufferReader(data)))
    for data in (records["u"][:-6], records["u"][1:], gzip.compress(records["u"])[:-9]):
        with pytest.raises(ArchiveError):
            decode_record(data)


def test_reads_only_selected_byte_ranges_from_third_party_archive(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 40)
    uncompressed = {
        "a": record("a", "first"),
        "broken": b"not a record",
        "b": record("b", "second"),
    }
    compressed = {url: gzip.compress(record(url, url * 3)) for url in "cd"}
    members = [
        ("archive/1.warc", b"".join(uncompressed.values()), 0),
        ("archive/2.warc.gz", b"".join(compressed.values()), 0),
        ("indexes/1.cdxj", b"!meta 0 {}\n" + index("1.warc", uncompressed), 8),
        (
            "indexes/2.cdx.gz",
            b"".join(
                map(gzip.compress, index("2.warc.gz", compressed).splitlines(True))
            ),
            0,
        ),
    ]
    (tmp_path / "a crawl.wacz").write_bytes(make_zip_archive(members))
    archives = find_archives(spark, str(tmp_path))
    entries = read_index(
        archives.union(archives).union(spark.sql("select null"))
    ).filter("url != 'broken'")
    actual = rows(read_records(entries).selectExpr("url", "string(payload)"))
    assert actual == [("a", "first"), ("b", "second"), ("c", "ccc"), ("d", "ddd")]


@pytest.mark.parametrize(
    ("min_bytes", "revisits"), [(0, [(1, 3), (3, 3), (4, 5), (None, 3)]), (12, [])]
)
def test_round_trip(spark, tmp_path, monkeypatch, min_bytes, revisits):
    monkeypatch.setattr(web_archives, "RECORDS_PER_ARCHIVE", 4)
    pages = add_conflicting_columns(
        spark.createDataFrame(PAGES, "page_id long, url string, html string")
    )
    (tmp_path / "left-by-a-lost-task.wacz").write_bytes(b"PK")
    manifest = write_archives(pages, str(tmp_path), min_bytes)
    actual = resolve_revisits(
        read_records(read_index(manifest)).checkpoint(), ["page_id", "payload"]
    ).collect()
    expected = [(page_id, html or "") for page_id, _, html in PAGES]
    assert sort_rows(
        (row.page_id, row.original.payload.decode()) for row in actual
    ) == sort_rows(expected)
    assert (
        sort_rows(
            (row.page_id, row.original.page_id)
            for row in actual
            if row.record_type == "revisit"
        )
        == revisits
    )
    assert (
        len({row.record_id for row in actual})
        == len(PAGES)
        == sum(row.n_records for row in manifest.collect())
    )
    for row in manifest.collect():
        assert (
            zipfile.ZipFile(Path(row.archive.removeprefix("file:"))).testzip() is None
        )
