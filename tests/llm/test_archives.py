"""Tests for WARC round trips and fixity audits. All corruption here is injected deliberately."""

import gzip
import hashlib
from collections import Counter
from datetime import datetime
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crewlens.llm import fixity
from crewlens.llm.binary_files import BufferedFileReader, read_files
from crewlens.llm.fixity import (
    ROOT,
    TreeShape,
    merkle_tree_from_folder,
    diff_archives,
    merkle_tree,
    find_suspect_records,
)
from crewlens.llm.queries import replica_differences
from crewlens.llm.warc import (
    read_records,
    build_resource_record,
    iter_segments,
    iter_segments_in_range,
    write_archive,
)
from tests.llm.corpus import prose
from tests.support import assert_same_rows, frame, rows

NOON = datetime(2025, 6, 30, 12)
PAGES_SCHEMA = "page_id long, url string, html string"
TREE_SHAPE = TreeShape(range_bytes=1024, fanout=4, n_shelves=4)


def make_records(count, compress=gzip.compress):
    return [
        compress(build_resource_record(n, f"u{n}", prose(n, 20).encode(), NOON))
        for n in range(count)
    ]


def flip_bit(record, offset=40):
    return record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]


def tree(*files):
    files_df = frame("file string, content binary", files).withColumn(
        "level", F.lit("extra")
    )
    return merkle_tree(files_df, TREE_SHAPE)


@pytest.mark.parametrize("pack", [gzip.compress, bytes])
def test_scan_covers_all_bytes_and_recovers_after_bit_flip(pack):
    first, second, third = make_records(3, pack)
    for offset in range(len(second)):
        parts = [first, flip_bit(second, offset), third, third[:-3]]
        segments = list(iter_segments(b"".join(parts)))
        assert [segment.length for segment in segments] == list(map(len, parts))
        assert segments[2].block == prose(2, 20).encode() and segments[3].fields is None


def test_edge_case_pages_round_trip_as_valid_gzip_files(spark, tmp_path):
    nested_record = build_resource_record(1, "inner", b"x", NOON).decode()
    pages = [
        *[(1, "https://example.org/a?b=c", "<p>año</p>\0")] * 2,
        (None, None, None),
        (2, "https://example.org/\r\nWARC-Type: é", nested_record),
        (3, "", prose(1, 3000)),
        (4, "huge", "x" * (17 << 20)),
    ]
    pages_df = frame(PAGES_SCHEMA, pages).withColumn("content", F.lit("extra"))
    write_archive(pages_df, str(tmp_path / "a"), NOON, file_bytes=500)
    records_df = read_records(read_files(spark, str(tmp_path / "a"))).filter(
        "type = 'resource'"
    )
    urls = [pages[0][1]] * 2 + [
        "about:invalid",
        "https://example.org/%0D%0AWARC-Type:%20%C3%A9",
    ]
    expected = zip(
        [*urls, "about:invalid", "huge"], [(html or "").encode() for *_, html in pages]
    )
    assert Counter((row["url"], row["block"]) for row in rows(records_df)) == Counter(
        expected
    )
    for file in (tmp_path / "a").glob("part-*"):
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
    write_archive(pages_df.limit(0), str(tmp_path / "none"), NOON)
    assert read_files(spark, str(tmp_path / "none")).isEmpty()


def test_audit_reports_each_corrupt_record_and_prunes_matching_branches(spark):
    large_records = make_records(300)
    small_records = make_records(3)
    large_file = b"".join(large_records)
    small_file = b"".join(small_records)
    primary_df = tree(
        ("same", large_file),
        ("rot", large_file),
        ("cut", small_file),
        ("gap", small_file),
        ("lost", small_records[0]),
    )
    replica_df = tree(
        ("same", large_file),
        (
            "rot",
            b"".join(
                [
                    *large_records[:150],
                    flip_bit(large_records[150]),
                    *large_records[151:],
                ]
            ),
        ),
        ("cut", small_file[:-9]),
        ("gap", small_records[0] + small_records[2]),
        ("new", small_records[1]),
    )
    diffs = rows(diff_archives(primary_df, replica_df))
    assert sorted(
        (r["file"], r["finding"], r["url"], r["replica_is_readable"]) for r in diffs
    ) == [
        ("cut", "altered", "u2", False),
        ("gap", "missing", "u1", None),
        ("gap", "moved", "u2", True),
        ("lost", "missing", "u0", None),
        ("new", "unexpected", "u1", True),
        ("rot", "altered", "u150", False),
    ]
    [bit_rot_diff] = [row for row in diffs if row["file"] == "rot"]
    assert (
        large_file[bit_rot_diff["primary_offset"] :][: bit_rot_diff["primary_length"]]
        == large_records[150]
    )
    suspect_counts = Counter(
        row["file"] for row in rows(find_suspect_records(primary_df, replica_df))
    )
    assert suspect_counts["same"] == 0 and suspect_counts["rot"] < 10


def test_diff_handles_identical_empty_and_edge_case_replicas(spark):
    files = [("a", make_records(1)[0]), (None, b"junk"), ("empty", b""), ("null", None)]
    primary_df = tree(*files)
    replica_df = tree(*reversed(files))
    assert primary_df.filter(F.col("level") == ROOT).count() == 1
    assert diff_archives(primary_df, replica_df).isEmpty()
    assert [row.finding for row in diff_archives(primary_df, tree()).collect()] == [
        "missing"
    ] * 2
    duplicate_diff_df = diff_archives(primary_df, tree(*files, files[0]))
    assert duplicate_diff_df.select("file", "finding").collect() == [
        ("a", "unexpected")
    ]


def write_files(output_dir, files):
    output_dir.mkdir(exist_ok=True)
    for name, content in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(content)
    return str(output_dir)


def make_nested_record_parts():
    """Return a mix of records and invalid bytes, including long records with nested records.

    Nested records are either complete or extend past the end of the enclosing record.
    """
    raw = make_records(60, bytes)
    compressed = make_records(60)
    outer_records = [
        build_resource_record(0, "outer", b"".join(inner), NOON)
        for inner in (raw, compressed)
    ]
    overrun_bytes = sum(map(len, raw[:30]))
    fake_header = f"WARC/1.1\r\nContent-Length: {overrun_bytes}\r\n\r\n".encode()
    overrun_record = build_resource_record(
        0, "overrun", b"x" * 5000 + fake_header, NOON
    )
    garbage = b"WARC/1.1\r\n\x1f\x8b\x08 junk" * 900
    return [
        garbage,
        *compressed,
        *outer_records,
        garbage,
        *raw,
        overrun_record,
        *raw,
        outer_records[0],
        garbage,
    ]


@pytest.mark.parametrize("window_bytes", [1, 11, 1000])
def test_scan_is_independent_of_buffer_size(window_bytes):
    parts = make_nested_record_parts()
    reader = BufferedFileReader(pa.BufferReader(b"".join(parts)), window_bytes)
    digests = [
        reader.sha256(offset, length)
        for offset, length, *_ in iter_segments_in_range(reader, 0, reader.size)
    ]
    assert digests == [hashlib.sha256(part).digest() for part in parts]


def test_split_and_whole_file_reads_build_same_merkle_tree(
    spark, tmp_path, monkeypatch
):
    files = {
        "2024/crawl.warc.gz": b"".join(make_records(200)),
        "2025/crawl.warc.gz": b"".join(make_nested_record_parts()),
        "día=1/50% #a.warc": b"\0" * 20_000,
        "empty.warc": b"",
    }
    archive_dir = write_files(tmp_path / "an archive", files)
    expected = rows(tree(*files.items()))
    assert_same_rows(
        rows(merkle_tree_from_folder(spark, archive_dir, TREE_SHAPE, split_branches=1)),
        expected,
    )
    assert merkle_tree_from_folder(
        spark, write_files(tmp_path / "nothing", {})
    ).isEmpty()
    monkeypatch.setattr(fixity, "seekable_uri", lambda *_: None)
    assert_same_rows(
        rows(merkle_tree_from_folder(spark, archive_dir, TREE_SHAPE)), expected
    )


def test_replica_differences_match_record_by_record_comparison(spark, tmp_path):
    rng = Random(1)
    primary_files = {
        f"{year}/crawl.warc.gz": make_records(400) for year in (2023, 2024, 2025)
    }
    replica_files = {
        name: [
            flip_bit(r) if n % 2 and rng.random() < 0.1 else r
            for n, r in enumerate(records)
        ]
        for name, records in primary_files.items()
    }
    expected = [
        (name, "altered", offset, len(record))
        for name, records in primary_files.items()
        for record, replica_record, offset in zip(
            records, replica_files[name], accumulate([0, *map(len, records)])
        )
        if record != replica_record
    ]
    archive_dirs = [
        write_files(
            tmp_path / side, {name: b"".join(parts) for name, parts in files.items()}
        )
        for side, files in (("primary", primary_files), ("replica", replica_files))
    ]
    diff_df = replica_differences(spark, *archive_dirs)
    actual = diff_df.select(
        "file", "finding", "primary_offset", "primary_length"
    ).collect()
    assert len(expected) > 30 and sorted(actual) == expected


def test_hashes_file_larger_than_2_gib(spark, tmp_path):
    [record], stride = make_records(1), 60 << 20
    offsets = range(0, 36 * stride, stride)
    with open(tmp_path / "sparse.warc.gz", "wb") as file:
        for offset in offsets:
            file.seek(offset)
            file.write(record)
    leaves = rows(
        merkle_tree_from_folder(spark, str(tmp_path))
        .filter("level = 0")
        .orderBy("offset")
    )
    assert [leaf["offset"] for leaf in leaves if leaf["is_readable"]] == list(offsets)
    assert sum(leaf["length"] for leaf in leaves) == offsets[-1] + len(record) > 2**31
