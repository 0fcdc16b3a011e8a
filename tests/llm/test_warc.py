"""The pages and all damage in this file are made up for the tests."""

import gzip
import tracemalloc

import pyarrow as pa
import pytest

from tagtide.llm import fixity, warc
from tagtide.llm.fixity import (
    audit_replica,
    build_merkle_trees,
    compare_merkle_trees,
    read_merkle_trees,
)
from tagtide.llm.warc import read_archive, read_records, write_warc
from tests.helpers import make_df
from tests.llm.corpus import (
    assert_df_rows_equal,
    generate_text,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(record_id, body=None):
    body = (body or generate_text(record_id, 250)).encode()
    header = f"WARC/1.0\r\nWARC-Record-ID: <{record_id}>\r\nContent-Length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


def archive(spark, **contents):
    return with_conflicting_columns(
        make_df(spark, list(contents.items()), "file string, content binary")
    )


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


@pytest.fixture(scope="module")
def members():
    return [
        gzip.compress(make_warc_record(record_id), mtime=0) for record_id in range(400)
    ]


def test_edge_case_pages_round_trip_through_seekable_files(spark, tmp_path):
    nested_record = make_warc_record(1).decode()
    pages = [
        (1, "http://a.example/", "é😀"),
        (1, "http://a.example/", "é😀"),
        (None, None, None),
    ]
    pages += [
        (3, "http://b.example/\r\nX: y", nested_record),
        (4, "http://c.example/", "x" * 2**24),
    ]
    archive_dir = tmp_path / "crawl"
    write_warc(
        with_conflicting_columns(make_df(spark, pages, PAGES_SCHEMA)).coalesce(2),
        str(archive_dir),
        records_per_file=2,
    )

    rows = read_records(read_archive(spark, str(archive_dir))).collect()
    expected_urls = [
        (url or "about:blank").replace("\r\n", "%0D%0A") for _, url, _ in pages
    ]
    actual = [
        (row.headers["warc-target-uri"], row.block.partition(b"\r\n\r\n")[2].decode())
        for row in rows
    ]
    assert sorted(actual) == sorted(
        zip(expected_urls, (html or "" for *_, html in pages), strict=True)
    )
    for row in rows:
        member = (archive_dir / row.file).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert gzip.decompress(member).endswith(b"\r\n\r\n" + row.block + b"\r\n\r\n")


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "crawl"))
    empty_df = read_archive(spark, str(tmp_path / "crawl"))
    assert read_records(empty_df).collect() == []
    assert audit_replica(empty_df, empty_df).collect() == []


def test_reader_recovers_from_corruption_and_accounts_for_every_byte(spark, members):
    segments = [
        b"junk",
        members[0],
        flip_bit(members[1], 50),
        make_warc_record(2),
        make_warc_record(3)[:-9],
        members[4],
        members[5][:-3],
    ]
    rows = (
        read_records(archive(spark, a=b"".join(segments), b=None, c=b""))
        .orderBy("offset")
        .collect()
    )
    assert [(row.length, row.intact) for row in rows] == [
        (len(segment), n % 2 == 1) for n, segment in enumerate(segments)
    ]


def test_streamed_read_matches_in_memory_read(spark, tmp_path, members):
    archive_dir = tmp_path / "odd 100% name"
    archive_dir.mkdir()
    segments = [
        b"junk" * 2047,
        make_warc_record(1),
        flip_bit(members[1], 50),
        make_warc_record(3)[:-9],
        *members,
        b"WARC/1.0\r\n",
    ]
    (archive_dir / "a b.warc.gz").write_bytes(b"".join(segments))
    (archive_dir / "large.warc").write_bytes(
        make_warc_record(1, "x" * 9 * 2**20) + make_warc_record(2)
    )
    (archive_dir / "empty.warc").touch()
    in_memory_rows, streamed_rows = (
        read_records(read_archive(spark, str(archive_dir), streamed))
        .orderBy("file", "offset")
        .collect()
        for streamed in (False, True)
    )
    assert sum(row.intact for row in in_memory_rows) == len(members) + 3
    assert streamed_rows == in_memory_rows


def test_streamed_read_does_not_load_entire_file_into_memory(tmp_path):
    path = tmp_path / "large.warc"
    record = make_warc_record(1, "x" * 50_000)
    path.write_bytes(record * 1000 + bytes(50_000_000) + record * 1000)
    tracemalloc.start()
    try:
        with warc._open_content(pa.scalar(path.as_uri())) as content:
            lengths = [row["length"] for row in warc._split(content)]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert lengths == [len(record)] * 1000 + [50_000_000] + [len(record)] * 1000
    assert peak_bytes < path.stat().st_size / 5


def test_audit_locates_each_type_of_replica_mismatch(spark, members):
    full_archive = b"".join(members)
    small_archive = b"".join(members[:3])
    uncompressed = make_warc_record(0) + make_warc_record(1)
    corrupt_record_offset = len(b"".join(members[:250]))
    original_df = archive(
        spark,
        same=full_archive,
        rot=full_archive,
        cut=small_archive,
        lost=members[7],
        edited=uncompressed,
        shifted=small_archive,
    )
    replica_df = archive(
        spark,
        same=full_archive,
        rot=flip_bit(full_archive, corrupt_record_offset + 100),
        cut=members[0] + members[1],
        lost=None,
        edited=flip_bit(uncompressed, len(uncompressed) - 20),
        shifted=members[0] + members[2] + members[1],
        new=members[9],
    )
    report_df = audit_replica(original_df.union(original_df), replica_df)
    assert report_df.filter("file = 'rot'").first().offset == corrupt_record_offset
    expected = [
        ("rot", "<250>", "corrupt"),
        ("cut", "<2>", "missing"),
        ("lost", "<7>", "missing"),
    ]
    expected += [("edited", "<1>", "changed"), ("new", "<9>", "extra")]
    expected += [("shifted", "<1>", "moved"), ("shifted", "<2>", "moved")]
    assert_df_rows_equal(
        report_df.select("file", "record_id", "finding").distinct(), expected
    )


def test_merkle_comparison_traverses_only_mismatched_subtrees(
    spark, tmp_path, members, monkeypatch
):
    full_archive = b"".join(members)
    build_merkle_trees(
        archive(spark, a=full_archive, b=full_archive), str(tmp_path / "original")
    )
    replica_levels = build_merkle_trees(
        archive(spark, a=full_archive, b=flip_bit(full_archive, 100)),
        str(tmp_path / "replica"),
    )
    compared_node_counts = []
    original_differences = fixity._differences

    def spy_differences(expected_df, actual_df):
        compared_node_counts.append(expected_df.count())
        return original_differences(expected_df, actual_df)

    monkeypatch.setattr(fixity, "_differences", spy_differences)
    original_levels = read_merkle_trees(spark, str(tmp_path / "original"))
    assert compare_merkle_trees(original_levels, replica_levels).count() == 1
    first_range_leaf_count = (
        original_levels[-1]
        .filter(f"file = 'b' AND offset < {fixity.LEVEL_SPAN_BYTES[-1]}")
        .count()
    )
    assert compared_node_counts == [
        2,
        1,
        original_levels[2].count() // 2,
        first_range_leaf_count,
    ]
    assert first_range_leaf_count < len(members) / 3
