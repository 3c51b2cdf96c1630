"""Tests that the fixity audit locates corruption. All archives and corruption are synthetic."""

import gzip
import hashlib
import io
import tracemalloc

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import row_multiset, rows
from tillworks.llm.fixity import audit_replicas, build_merkle_trees
from tillworks.llm.warc import (
    list_replicas,
    open_archive,
    read_replicas,
    iter_record_ranges,
)

REPLICAS = ["a", "b", "c"]


def make_record(block: bytes) -> bytes:
    header = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(
        block
    )
    return header + block + b"\r\n\r\n"


RECORDS = [make_record(b"page %03d " % n * 5) for n in range(40)]
WHOLE, SIZE = b"".join(RECORDS), len(RECORDS[0])


def flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def get_record_ranges(content: bytes) -> list[tuple]:
    return list(iter_record_ranges(io.BytesIO(content)))


def make_archives_df(spark, copies):
    return spark.createDataFrame(copies, "replica string, file string, content binary")


@pytest.mark.parametrize("stored", [bytes, gzip.compress])
def test_ranges_cover_all_bytes_and_resync_after_corruption(stored):
    parts = [
        stored(make_record(block))
        for block in (b"first", b"", make_record(b"nested") * 2000)
    ]
    content = b"".join(parts)
    starts = [0, len(parts[0]), len(parts[0]) + len(parts[1])]
    assert get_record_ranges(content) == [
        (n, len(part), True) for n, part in zip(starts, parts)
    ]
    for corrupt_offset in range(starts[2]):
        ranges = get_record_ranges(flip_bit(content, corrupt_offset))
        assert [offset for offset, _, _ in ranges] == starts
        assert ranges[-1] == (starts[2], len(parts[2]), True)


def test_finds_records_across_buffer_boundaries_and_with_long_headers():
    for gap in range(2**14 - 12, 2**14 + 12):
        assert get_record_ranges(b"?" * gap + RECORDS[0]) == [
            (0, gap, False),
            (gap, SIZE, True),
        ]
    long_header_record = RECORDS[0].replace(b"resource", b"x" * 100_000)
    assert get_record_ranges(long_header_record) == [(0, len(long_header_record), True)]


def test_reads_file_over_2gb_with_bounded_memory(spark, tmp_path):
    path, block_bytes = tmp_path / "large.warc", 2**31
    with path.open("wb") as sparse_file:
        sparse_file.write(b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % block_bytes)
        second_offset = sparse_file.seek(block_bytes, io.SEEK_CUR) + 4
        sparse_file.write(
            b"\r\n\r\n" + RECORDS[0] + b"WARC/1.1\r\nContent-Length: 999\r\n\r\n"
        )

    tracemalloc.start()
    with open_archive(str(path)) as archive:
        actual = [
            (offset, well_formed)
            for offset, _, well_formed in iter_record_ranges(archive)
        ]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        actual == [(0, True), (second_offset, True), (second_offset + SIZE, False)]
        and peak < 2**24
    )

    leaves_df = build_merkle_trees(
        list_replicas(spark, {"a": str(tmp_path)}), fanout=1024
    )[0]
    assert (second_offset, hashlib.sha256(RECORDS[0]).hexdigest()) in rows(
        leaves_df, "node", "digest"
    )


def test_audit_locates_each_corruption_type(spark):
    variants = {
        "sound": [WHOLE] * 3,
        "flip": [WHOLE, flip_bit(WHOLE, 17 * SIZE + 70), WHOLE],
        "cut": [WHOLE, WHOLE, WHOLE[: 38 * SIZE + 9]],
        "dropped": [b"".join(RECORDS[:38] + RECORDS[39:]), WHOLE, WHOLE],
        "grown": [WHOLE + b"junk", WHOLE, WHOLE],
        "tie": [RECORDS[0], RECORDS[1]],
        "alone": [WHOLE],
        None: [None, b"", None],
    }
    copies = [
        (r, file, data)
        for file, contents in variants.items()
        for r, data in zip(REPLICAS, contents)
    ]
    archives_df = make_archives_df(spark, copies + copies[:2]).withColumn(
        "digest", lit("clash")
    )
    tree_levels = build_merkle_trees(archives_df, range_bytes=300, fanout=4)
    audit_rows = audit_replicas(tree_levels, REPLICAS).collect()
    assert len(tree_levels) == 4 and len(
        {(row.file, row.replica) for row in audit_rows}
    ) == 3 * len(variants)
    findings = [
        (r.file, r.replica, r.finding, r.offset)
        for r in audit_rows
        if r.finding != "intact"
    ]
    assert row_multiset(findings) == row_multiset(
        [
            ("flip", "b", "altered", 17 * SIZE),
            ("cut", "c", "altered", 38 * SIZE),
            ("cut", "c", "missing", 39 * SIZE),
            ("dropped", "a", "moved", 38 * SIZE),
            ("dropped", "a", "missing", 38 * SIZE),
            ("grown", "a", "unexpected", 40 * SIZE),
            ("tie", "a", "undecided", 0),
            ("tie", "b", "undecided", 0),
            ("tie", "c", "missing_file", None),
            ("alone", "a", "unverified", None),
            ("alone", "b", "missing_file", None),
            ("alone", "c", "missing_file", None),
        ]
    )
    (bit_flip_row,) = (
        row for row in audit_rows if (row.file, row.replica) == ("flip", "b")
    )
    assert bit_flip_row.expected_digest == hashlib.sha256(RECORDS[17]).hexdigest()


def test_audit_skips_subtrees_with_matching_digests(spark):
    copies = zip(REPLICAS, "fff", [WHOLE, flip_bit(WHOLE, 70), WHOLE])
    leaves_df, *upper_levels = build_merkle_trees(
        make_archives_df(spark, list(copies)), range_bytes=1000
    )
    tampered_digest = when(col("node") >= 1000, col("replica")).otherwise(col("digest"))
    audit_df = audit_replicas(
        [leaves_df.withColumn("digest", tampered_digest), *upper_levels], REPLICAS
    )
    assert rows(audit_df.filter("finding != 'intact'"), "replica", "offset") == [
        ("b", 0)
    ]


def test_merkle_root_is_independent_of_other_files(spark):
    small = ("a", "small", WHOLE)
    large = ("a", "large", make_record(b"x" * 3_000_000) * 2)
    roots = [
        build_merkle_trees(make_archives_df(spark, copies))[-1]
        for copies in ([small], [small, large])
    ]
    assert set(rows(roots[0], "file", "digest")) < set(rows(roots[1], "file", "digest"))


@pytest.mark.parametrize("find", [list_replicas, read_replicas])
def test_audits_directories_of_compressed_files(spark, tmp_path, find):
    members = [gzip.compress(record, mtime=0) for record in RECORDS]
    for replica in REPLICAS:
        content = b"".join(members)
        folder = tmp_path / f"copy {replica}" / "2024"
        folder.mkdir(parents=True)
        (folder / "notes.txt").write_text(replica)
        corrupted = flip_bit(content, len(members[0]) + 30)
        (folder / "x.warc.gz").write_bytes(corrupted if replica == "c" else content)
    archives_df = find(spark, {name: f"{tmp_path}/copy {name}/" for name in REPLICAS})
    audit_df = audit_replicas(build_merkle_trees(archives_df), REPLICAS).filter(
        "finding != 'intact'"
    )
    assert rows(audit_df, "file", "replica", "offset", "well_formed") == [
        ("2024/x.warc.gz", "c", len(members[0]), False)
    ]


def test_empty_input_has_no_findings(spark):
    assert (
        audit_replicas(
            build_merkle_trees(make_archives_df(spark, [])), REPLICAS
        ).count()
        == 0
    )
