"""Test ZIP central directories, WARC records and WACZ packages. All pages and records are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext

from redloom.llm import queries, queries_sql, web_archives
from redloom.llm.web_archives import (
    read_index,
    read_records,
    resolve_revisits,
    write_archives,
)
from redloom.llm.zip_directory import read_central_directory
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.llm.corpora import to_multiset, pages, prose, add_conflicting_columns

LONG = "é" * 70 + "\r\n\r\nWARC/1.1\r\n"
EXACT = "x" * 100
SHORT = "x" * 99
ROWS = [
    (5, "http://a.example/", LONG),
    (-3, "http://b.example/ä ö\r\nX: y", LONG),
    (9, None, LONG),
    (1, "", None),
]
ROWS += [
    (2, "u", ""),
    (6, "v", SHORT),
    (7, "v", SHORT),
    (11, "w", EXACT),
    (10, "w", EXACT),
]
ROWS += [(8, "z", prose(1, 600_000))]


def zip_members(members, comment=b"", method=zipfile.ZIP_STORED):
    stream = io.BytesIO()
    with zipfile.ZipFile(stream, "w") as archive:
        archive.comment = comment
        for name, content in members.items():
            archive.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name.endswith(".cdxj") else method,
            )
    return stream.getvalue()


def unzip_members(file):
    return {
        member.name: b"".join(member.chunks(file))
        for member in read_central_directory(file)
    }


@pytest.mark.parametrize(
    "zip64_limit", [zipfile.ZIP64_LIMIT, 200], ids=["plain", "zip64"]
)
@pytest.mark.parametrize(
    "comment", [b"", b"a comment with PK\x05\x06 in it".ljust(60_000)]
)
def test_reads_members_from_central_directory(monkeypatch, zip64_limit, comment):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    members = {
        "large": bytes(range(256)),
        "empty": b"",
        "déjà/vu.cdxj": b"line\n" * 99,
        "small": b"abc",
    }
    content = zip_members(members, comment)
    assert (b"PK\x06\x06" in content) == (zip64_limit == 200)
    assert (
        unzip_members(pa.BufferReader(content)) == members
        and unzip_members(pa.BufferReader(zip_members({}))) == {}
    )


def test_reads_zip64_with_offsets_over_4_gib_and_more_than_65535_members(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as stream:
        stream.seek(5 * 2**30)
        with zipfile.ZipFile(stream, "w") as archive:
            for number in range(66_000):
                archive.writestr(str(number), b"far away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        *others, last = read_central_directory(file)
        assert (len(others), last.name, b"".join(last.chunks(file))) == (
            65_999,
            "65999",
            b"far away",
        )


@pytest.mark.parametrize("huge", [False, True])
def test_edge_case_pages_round_trip(spark, tmp_path, monkeypatch, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
        for name, value in [
            ("MEMBER_BYTES", 600),
            ("STRIPE_BYTES", 1000),
            ("GAP_BYTES", 0),
        ]:
            monkeypatch.setattr(web_archives, name, value)
    rows = [
        *ROWS,
        ROWS[0],
        ROWS[1],
        (None, "n", LONG),
        (None, "m", "y" * 200),
        (None, "m", "y" * 200),
    ]
    assert write_archives(
        add_conflicting_columns(pages(spark, rows)), str(tmp_path)
    ) == len(rows)
    actual = resolve_revisits(read_records(read_index(spark, str(tmp_path)))).collect()

    first_ids = {LONG: -3, EXACT: 10}
    original_ids = [
        first_ids.get(html) if first_ids.get(html) != page_id else None
        for page_id, _, html in rows
    ]
    expected = [
        (
            page_id,
            (html or "").encode(),
            "response" if original_id is None else "revisit",
            original_id,
        )
        for (page_id, _, html), original_id in zip(rows, original_ids)
    ]
    assert to_multiset(
        actual, "page_id", "payload", "record_type", "original_page_id"
    ) == Counter(expected)
    assert {"about:blank", "http://b.example/%C3%A4%20%C3%B6%0D%0AX:%20y"} < {
        row.url for row in actual
    }


def test_package_is_readable_by_standard_tools_after_task_retry(
    spark, tmp_path, monkeypatch
):
    original_member_records = web_archives._member_records

    def fail_on_first_attempt(*args):
        yield from original_member_records(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    monkeypatch.setattr(web_archives, "_member_records", fail_on_first_attempt)
    write_archives(pages(spark, ROWS[:3]).coalesce(1), str(tmp_path))
    (package,) = tmp_path.iterdir()
    with zipfile.ZipFile(package) as archive:
        assert archive.testzip() is None
        resources = json.loads(archive.read("datapackage.json"))["resources"]
        assert all(
            archive.getinfo(resource["path"]).file_size == resource["bytes"]
            for resource in resources
        )
        warc = gzip.decompress(archive.read("archive/data-00000.warc.gz"))
    assert (warc.count(b"WARC-Type: revisit\r\n"), warc.count(LONG.encode())) == (2, 1)
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, ROWS[:3]), str(tmp_path))


def make_third_party_package(length_error=0):
    block = b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1;x=y\r\nc\r\n0\r\n\r\n"
    header = f"WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    record = header.encode() + block + b"\r\n\r\n"
    corrupt_record = b"deliberately corrupted for the test"
    entries = [
        ("bad", "0", str(len(corrupt_record))),
        ("good", len(corrupt_record), len(record) + length_error),
    ]
    lines = [
        dict(zip(["url", "offset", "length"], entry)) | {"filename": "a.warc"}
        for entry in entries
    ]
    index = [
        b"!meta 0 {}\n",
        *(f"key 2020 {json.dumps(line)}\n".encode() for line in lines),
    ]
    return {
        "archive/a.warc": corrupt_record + record,
        "indexes/index.cdx.gz": b"".join(map(gzip.compress, index)),
    }


def test_reads_only_selected_records_from_third_party_package(spark, tmp_path):
    (tmp_path / "crawl.wacz").write_bytes(zip_members(make_third_party_package()))
    index = read_index(spark, str(tmp_path))
    selected_df = read_records(index.filter("url = 'good'"))
    assert selected_df.select("page_id", "status", "payload").collect() == [
        (None, 404, b"abc")
    ]
    with pytest.raises(Exception, match="crawl.wacz cannot be read: an index entry"):
        read_records(index).collect()


@pytest.mark.parametrize(
    "content, message",
    [
        (zip_members(make_third_party_package())[:-5], "no ZIP directory"),
        (zip_members(make_third_party_package())[5:], "directory is damaged"),
        (
            zip_members(make_third_party_package(), method=zipfile.ZIP_DEFLATED),
            "compressed as a whole",
        ),
        (zip_members({"archive/a.warc": b""}), "no index"),
        (zip_members(make_third_party_package(length_error=1)), "outside of a.warc"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_invalid_package_raises_error_with_file_name(spark, tmp_path, content, message):
    (tmp_path / "faulty.zip").write_bytes(content)
    with pytest.raises(Exception, match=f"faulty.zip cannot be read: .*{message}"):
        read_index(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("rows", [None, ROWS, []], ids=["standard", "odd", "empty"])
def test_archived_pages_report_matches_sql(spark, small_tables, tmp_path, rows):
    if rows is not None:
        pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    folder = small_tables if rows is None else str(tmp_path)
    assert_same_rows(
        queries.archived_pages(spark, folder),
        run_duckdb_query(folder, queries_sql.ARCHIVED_PAGES),
    )


def test_skewed_payload_is_split_across_tasks_and_report_matches_reference(
    spark, tmp_path, monkeypatch, as_if_huge
):
    monkeypatch.setattr("redloom.llm.bloom.FEW_BYTES", 0)
    rows = [
        (
            k,
            f"http://example.org/{k}",
            "é" * 50 if k % 2 else f"{k % 10}" * (96 + k % 10),
        )
        for k in range(80)
    ]
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    expected, first_ids = [], {}
    for page_id, _, html in rows:
        first_id = (
            first_ids.setdefault(html, page_id)
            if len(payload := html.encode()) >= 100
            else page_id
        )
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    assert sorted(queries.archived_pages(spark, str(tmp_path)).collect()) == expected

    write_archives(pages(spark, rows[1::2]), str(tmp_path / "hot"))
    assert (
        len(
            [
                path
                for path in (tmp_path / "hot").iterdir()
                if not path.name.startswith(".")
            ]
        )
        > 4
    )
