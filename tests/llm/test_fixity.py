"""Test that the fixity audit reports exactly the corruption injected into synthetic archives."""

from __future__ import annotations

import gzip
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest

from jobaugur.errors import IncompleteOutputError, SettingsError
from jobaugur.llm.fixity import (
    FixityTrees,
    TreeShape,
    audit_replicas,
    build_trees,
    mismatching_nodes,
)
from jobaugur.llm.warc import Region, scan_file

TREE_SHAPE = TreeShape(range_bytes=500, fanout=2, height=3)


def make_warc_record(name: object, block: bytes = b"content") -> bytes:
    header = f"WARC/1.1\r\nWARC-Record-ID: <urn:{name}>\r\nWARC-Target-URI: http://example.com/{name}\r\n"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def gzip_records(records: list[bytes]) -> list[bytes]:
    return [gzip.compress(record, mtime=0) for record in records]


def corrupt_byte(content: bytes, position: int) -> bytes:
    corrupted = bytearray(content)
    corrupted[position] ^= 4
    return bytes(corrupted)


def scan_regions(content: bytes, gzipped: bool) -> list[Region]:
    return list(scan_file(pa.BufferReader(content), gzipped=gzipped))


def build_trees_from_files(
    spark, base_dir: Path, files: dict[str, list[bytes]], shape: TreeShape = TREE_SHAPE
) -> FixityTrees:
    (base_dir / "archive" / "deeper").mkdir(parents=True)
    for name, records in files.items():
        (base_dir / "archive" / name).write_bytes(b"".join(records))
    return build_trees(spark, str(base_dir / "archive"), str(base_dir / "trees"), shape)


@pytest.mark.parametrize("gzipped", [False, True])
def test_scan_splits_records_by_framing(gzipped):
    records = [
        make_warc_record(0, b""),
        make_warc_record(1, make_warc_record("nested")),
        make_warc_record(2, random.Random(0).randbytes(5_000_000)),
        make_warc_record(2),
    ]
    stored = gzip_records(records) if gzipped else records
    regions = scan_regions(b"".join(stored), gzipped)
    assert [region.sha256 for region in regions] == [
        sha256(record).hexdigest() for record in stored
    ]
    assert all(region.is_readable for region in regions)
    assert [region.record_id for region in regions] == [
        "<urn:0>",
        "<urn:1>",
        "<urn:2>",
        "<urn:2>",
    ]
    assert regions[0].uri == "http://example.com/0"
    assert scan_regions(b"", gzipped) == []


@pytest.mark.parametrize("gzipped", [False, True])
def test_byte_corruption_is_isolated_to_one_record(gzipped):
    records = [make_warc_record(number) for number in range(3)]
    first, middle, last = gzip_records(records) if gzipped else records
    for position in range(len(middle)):
        parts = [first, corrupt_byte(middle, position), last]
        regions = scan_regions(b"".join(parts), gzipped)
        assert [region.sha256 for region in regions] == [
            sha256(part).hexdigest() for part in parts
        ]
        assert (
            sum(
                region.length
                for region in scan_regions(first + middle[:position], gzipped)
            )
            == len(first) + position
        )


def test_audit_reports_corruption_and_visits_only_mismatched_nodes(spark, tmp_path):
    records = [make_warc_record(number) for number in range(100, 160)]
    gzip_members = gzip_records(records)
    sample = records[:3]
    shared_files = {
        "same.warc": records + records,
        "empty.warc": [],
        "notes.txt": [b"not an archive"],
    }
    primary_files = {
        "deeper/bit.warc.gz": gzip_members,
        "cut.warc": sample,
        "longer.warc": sample,
        "lost.warc": sample[:1],
    }
    replica_files = {
        "deeper/bit.warc.gz": [
            *gzip_members[:31],
            corrupt_byte(gzip_members[31], -6),
            *gzip_members[32:],
        ],
        "cut.warc": [sample[0], sample[2]],
        "longer.warc": [*sample, b"stray bytes"],
    }
    primary = build_trees_from_files(
        spark, tmp_path / "one copy", shared_files | primary_files
    )
    replica = build_trees_from_files(
        spark, tmp_path / "another", shared_files | replica_files
    )

    offset = sum(map(len, gzip_members[:31]))
    columns = "file", "finding", "record_id", "replica_offset", "replica_is_readable"
    assert sorted(audit_replicas(primary, replica).select(*columns).collect()) == [
        ("cut.warc", "missing", "<urn:101>", None, None),
        ("cut.warc", "moved", "<urn:102>", len(sample[0]), True),
        ("deeper/bit.warc.gz", "altered", "<urn:131>", offset, False),
        ("longer.warc", "unexpected", None, 3 * len(sample[0]), False),
        ("lost.warc", "missing", "<urn:100>", None, None),
    ]
    levels = mismatching_nodes(primary, replica)
    mismatch_dfs = [
        level.table.filter("file LIKE '%bit%' OR file = 'same.warc'")
        for level in levels
    ]
    leaf = offset // TREE_SHAPE.range_bytes
    assert [[row.node for row in df.collect()] for df in mismatch_dfs] == [
        [leaf],
        [leaf // 2],
        [leaf // 4],
        [0],
    ]
    assert audit_replicas(primary, primary).collect() == []


def test_accepts_empty_archives_and_rejects_incompatible_or_incomplete_trees(
    spark, tmp_path
):
    empty_trees, incompatible_trees = (
        build_trees_from_files(
            spark, tmp_path / str(size), {}, TreeShape(size, height=1)
        )
        for size in (10, 20)
    )
    assert audit_replicas(empty_trees, empty_trees).collect() == []
    with pytest.raises(SettingsError, match="different shapes"):
        audit_replicas(empty_trees, incompatible_trees)
    with pytest.raises(IncompleteOutputError):
        FixityTrees(spark, str(tmp_path))
