"""Tests for locating corruption in WARC replicas. All records and corruption are synthetic."""

import base64
import gzip
import tracemalloc
from hashlib import sha1, sha256
from io import SEEK_CUR, BytesIO
from itertools import accumulate

import pytest

from tests.llm.support import prose, with_conflicting_columns
from tests.support import collect_rows, collect_sorted_rows
from viewtide.llm.fixity import (
    RANGE_BYTES,
    audit_replicas,
    hash_replicas,
    build_merkle_trees,
    read_replicas,
    find_suspect_records,
)
from viewtide.llm.warc import CHUNK_BYTES, split_archive, hash_raw_segment


def make_warc_record(record_id, text=None):
    block = (prose(record_id, 150) if text is None else text).encode()
    digest = base64.b32encode(sha1(block).digest()).decode()
    header = f"WARC/1.0\r\nWARC-Record-ID: <{record_id}>\r\nWARC-Block-Digest: sha1:{digest}\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def flip_bit(stored, offset=200):
    return stored[:offset] + bytes([stored[offset] ^ 1]) + stored[offset + 1 :]


def zipped(stored):
    return gzip.compress(stored, mtime=0)


def build_trees(spark, rows):
    archives_df = spark.createDataFrame(
        rows, "replica string, file string, content binary"
    )
    return build_merkle_trees(
        with_conflicting_columns(archives_df, "level digest node status")
    )


def run_audit(spark, rows, replicas="abc"):
    report_df = audit_replicas(build_trees(spark, rows), list(replicas))
    return collect_sorted_rows(
        report_df.select("file", "replica", "status", "record_id", "repair_from")
    )


@pytest.mark.parametrize("store", [bytes, zipped])
def test_split_archive_covers_file_and_recovers_after_corruption(store):
    parts = [
        store(make_warc_record(0, "")),
        flip_bit(store(make_warc_record(1))),
        store(make_warc_record(2, "WARC/1.0\r\n" * 9)),
    ]
    parts += [
        b"junk",
        store(make_warc_record(3, "long " * 500_000)),
        store(make_warc_record(4))[:-9],
    ]
    segments = list(split_archive(BytesIO(b"".join(parts))))
    assert [segment.end for segment in segments] == list(accumulate(map(len, parts)))
    record_ids = [
        segment.fields and segment.fields["warc-record-id"] for segment in segments
    ]
    assert record_ids == ["<0>", None, "<2>", None, "<3>", None]


@pytest.mark.parametrize("store", [bytes, lambda data: gzip.compress(data, 0, mtime=0)])
def test_handles_records_spanning_chunk_boundaries(store):
    for pad_length in range(CHUNK_BYTES - 200, CHUNK_BYTES + 10):
        padded_record = make_warc_record(2).replace(
            b"\r\n", b"\r\nPad: " + b"x" * pad_length + b"\r\n", 1
        )
        parts = [
            b"?" * pad_length,
            store(make_warc_record(1, "x" * pad_length)),
            store(padded_record),
            store(make_warc_record(3)),
        ]
        file = BytesIO(b"".join(parts))
        actual = [
            (bool(segment.fields), hash_raw_segment(file, segment))
            for segment in split_archive(file)
        ]
        assert actual == [
            (i > 0, sha256(part).digest()) for i, part in enumerate(parts)
        ]


@pytest.mark.parametrize("store", [bytes, zipped])
def test_streams_large_record_with_bounded_memory(store):
    length = 128 * 1024 * 1024
    file = BytesIO(store(make_warc_record(1, "x" * length)))
    tracemalloc.start()
    (segment,) = split_archive(file)
    hash_raw_segment(file, segment)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert segment.fields["content-length"] == str(length)
    assert peak_bytes < 4 * 1024 * 1024


def test_locates_corruption_in_file_larger_than_2_gib(spark, tmp_path):
    length = 2**31 + 5
    with open(tmp_path / "video.warc", "wb") as sparse_file:
        sparse_file.write(f"WARC/1.1\r\nContent-Length: {length}\r\n\r\n".encode())
        offset = sparse_file.seek(length, SEEK_CUR) + sparse_file.write(b"\r\n\r\n")
        sparse_file.write(flip_bit(make_warc_record(1)) + make_warc_record(2))
    report_df = audit_replicas(hash_replicas(spark, {"only": str(tmp_path)}), ["only"])
    assert collect_rows(report_df.select("status", "offset", "n_records")) == [
        ("corrupt", offset, 2)
    ]


def test_classifies_each_corruption_type(spark):
    record1, record2, record3 = (make_warc_record(record_id) for record_id in (1, 2, 3))
    replica_a_files = {
        "altered": record1 + make_warc_record(2, prose(2, 150).upper()) + record3,
        "cut": record1 + record2,
        "flipped": record1 + flip_bit(record2) + record3,
        "gap": record1 + record3,
        "lost": None,
        "sound": record1 + record2 + record3,
    }
    rows = [("a", file, content) for file, content in replica_a_files.items()]
    rows += [
        (replica, file, record1 + record2 + record3)
        for file in replica_a_files
        for replica in "bcc"
    ]
    report = run_audit(
        spark,
        [*rows, (None, "x", record1), ("a", None, record1), ("other", "x", record1)],
    )
    assert [row[2] for row in report if row[1] != "a"] == ["intact"] * 12
    assert [row for row in report if row[1] == "a"] == [
        ("altered", "a", "altered", "<2>", "b"),
        ("cut", "a", "missing", "<3>", "b"),
        ("flipped", "a", "corrupt", "<2>", "b"),
        ("gap", "a", "missing", "<2>", "b"),
        ("gap", "a", "moved", "<3>", "b"),
        ("lost", "a", "file_missing", None, None),
        ("sound", "a", "intact", None, None),
    ]


def test_handles_ties_shared_corruption_and_empty_input(spark):
    rows = [
        ("a", "tie", make_warc_record(1, "yes")),
        ("b", "tie", make_warc_record(1, "no")),
    ]
    for replica in "ab":
        rows += [
            (replica, "both", flip_bit(make_warc_record(1))),
            (replica, "empty", b""),
        ]
    rows += [
        ("a", "twice", make_warc_record(1)),
        ("b", "twice", make_warc_record(1) * 2),
    ]
    statuses = [row[2] for row in run_audit(spark, rows, "ab")]
    assert statuses == ["corrupt"] * 2 + ["intact"] * 2 + ["disputed"] * 2 + [
        "missing",
        "intact",
    ]
    assert run_audit(spark, []) == []


def test_file_audit_traverses_only_corrupted_merkle_branch(spark, tmp_path):
    members = [zipped(make_warc_record(record_id)) for record_id in range(3000)]
    corrupted_members = [*members[:2000], flip_bit(members[2000]), *members[2001:]]
    replica_dirs = {"good": tmp_path / "site one", "bad": tmp_path / "site%20two"}
    for replica_dir, content in zip(
        replica_dirs.values(), (members, corrupted_members), strict=True
    ):
        (replica_dir / "2024").mkdir(parents=True)
        (replica_dir / "2024/crawl.warc.gz").write_bytes(b"".join(content))
        (replica_dir / "notes.txt").write_text(str(replica_dir))
    locations = {replica: f"{path}/" for replica, path in replica_dirs.items()}
    trees_df = hash_replicas(spark, locations)
    assert collect_sorted_rows(trees_df) == collect_sorted_rows(
        build_merkle_trees(read_replicas(spark, locations))
    )

    offset = sum(map(len, members[:2000]))
    assert set(collect_rows(find_suspect_records(trees_df, 2).select("parent"))) == {
        (offset // RANGE_BYTES,)
    }
    corrupt_row, intact_row = (
        audit_replicas(trees_df, list(replica_dirs)).orderBy("replica").collect()
    )
    assert (corrupt_row.file, corrupt_row.offset, corrupt_row.length) == (
        "2024/crawl.warc.gz",
        offset,
        len(members[2000]),
    )
    assert (corrupt_row.n_records, intact_row.n_records, intact_row.status) == (
        2999,
        3000,
        "intact",
    )
    assert corrupt_row.root != intact_row.root


def test_small_files_share_partitions_and_large_files_do_not(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    parallelism = spark.sparkContext.defaultParallelism
    for record_id in range(6 * parallelism):
        (tmp_path / f"{record_id}.warc").write_bytes(make_warc_record(record_id))
    trees_df = hash_replicas(session, {"only": str(tmp_path)})
    assert trees_df.rdd.getNumPartitions() == parallelism
    assert trees_df.where("level = 0").count() == 6 * parallelism

    monkeypatch.setattr("viewtide.llm.fixity._TASK_BYTES", 100)
    assert (
        hash_replicas(session, {"only": str(tmp_path)}).rdd.getNumPartitions()
        == 6 * parallelism
    )
