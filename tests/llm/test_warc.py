"""Test WARC write/read round trips and the handling of corrupt archives."""

import gzip
import hashlib
import io
import os
import random
import tracemalloc
from collections import Counter

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_sentence,
    create_df_with_conflicting_columns,
)
from tillbook.llm import warc_records
from tillbook.llm.warc import PAGE_ID_HEADER, read_warc, with_originals, write_warc

PAGE_COLUMNS = "page_id url html"


def test_round_trip_preserves_payloads_and_deduplicates_large_ones(spark, tmp_path):
    large_html = "é" * 500
    small_html = "s" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    rows = [
        (i, f"http://a.example/{i}", html)
        for i, html in enumerate(
            [*EDGE_CASE_TEXTS, warc_like_html, generate_sentence(1, 400_000)]
        )
    ]
    rows += [
        (20, None, large_html),
        (22, "http://a.example/x\r\ny: z", large_html),
        (22, "", large_html),
        (None, "u", large_html),
    ]
    rows += [(30, "u", small_html), (31, "u", small_html)]
    folder = str(tmp_path / "with space")
    write_warc(
        create_df_with_conflicting_columns(
            create_df(spark, rows, PAGE_COLUMNS), "payload content original_id"
        ),
        folder,
        file_bytes=600,
    )

    records = with_originals(read_warc(spark, folder), "payload", "headers").collect()
    actual = Counter(
        (row.headers.get(PAGE_ID_HEADER), bytes((row.original or row).payload))
        for row in records
    )
    assert actual == Counter(
        (None if i is None else str(i), (html or "").encode()) for i, _, html in rows
    )
    revisits = [row for row in records if row.record_type == "revisit"]
    assert {
        (row.headers.get(PAGE_ID_HEADER), row.original.headers[PAGE_ID_HEADER])
        for row in revisits
    } == {
        ("20", "22"),
        (None, "22"),
    }
    assert all(row.payload == b"" for row in revisits)
    assert {"about:blank", "http://a.example/x%0D%0Ay:%20z"} <= {
        row.url for row in records
    }


def test_empty_write_yields_no_records_and_failed_attempt_files_are_ignored(
    spark, tmp_path
):
    write_warc(create_df(spark, [], PAGE_COLUMNS), str(tmp_path))
    (tmp_path / "part-lost.warc.gz").write_bytes(
        warc_records.encode({"WARC-Type": "resource"}, b"left behind")[:20]
    )
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_tasks_resolve_relative_paths_like_spark(spark, tmp_path):
    relative_path = os.path.relpath(tmp_path)
    write_warc(create_df(spark, [(1, "u", "page")], PAGE_COLUMNS), relative_path)
    assert len(list(tmp_path.glob("*.warc.gz"))) == 1
    assert [
        bytes(row.payload) for row in read_warc(spark, relative_path).collect()
    ] == [b"page"]


def test_reports_member_exceeding_content_length_without_buffering_it():
    # Synthetic archive: 40 MB of records in a single gzip member, followed by a valid member.
    valid_member = warc_records.encode(
        {"WARC-Type": "resource"}, random.Random(0).randbytes(100_000)
    )
    archive = io.BytesIO(
        gzip.compress(gzip.decompress(valid_member) * 400, compresslevel=0)
        + valid_member
    )
    tracemalloc.start()
    problems = [record.problem for record in warc_records.read(archive)]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert problems == ["Content-Length does not frame the block", None]
    assert peak_bytes < 2 << 20


def test_reads_third_party_archives_and_fails_on_corruption_in_strict_mode(
    spark, tmp_path
):
    digest = hashlib.sha256(b"hello").hexdigest()
    header = f"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Block-Digest: sha256:{digest}\r\nContent-Length: 5\r\n\r\n"
    # The second record is corrupted on purpose.
    members = [
        gzip.compress(header.encode() + block + b"\r\n\r\n")
        for block in (b"hello", b"jello")
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    actual = (
        read_warc(spark, str(tmp_path), strict=False)
        .select("offset", "record_type", "problem")
        .collect()
    )
    assert actual == [
        (0, "resource", None),
        (len(members[0]), "resource", "warc-block-digest does not match"),
    ]
    with pytest.raises(PythonException, match="does not match"):
        read_warc(spark, str(tmp_path)).collect()


def test_reader_recovers_from_each_corruption_type():
    blocks = [random.Random(i).randbytes(100_000) for i in range(3)]
    first, to_corrupt, last = (
        warc_records.encode({"WARC-Type": "resource"}, block) for block in blocks
    )
    # Corrupted on purpose: zeroed bytes, a wrong length, a wrong payload digest, non-WARC data, a truncated member.
    members = [
        first,
        to_corrupt[:500] + bytes(50) + to_corrupt[550:],
        gzip.compress(b"WARC/1.1\r\nContent-Length: 2\r\n\r\nabc\r\n\r\n"),
        warc_records.encode(
            {"WARC-Payload-Digest": warc_records.format_sha1_digest(bytes(20))}, b"abc"
        ),
        gzip.compress(b"plain text"),
        last,
        first[:-9],
    ]
    records = list(warc_records.read(io.BytesIO(b"".join(members))))
    assert [record.offset for record in records] == [
        sum(map(len, members[:i])) for i in range(len(members))
    ]
    assert [record.payload for record in records if not record.problem] == [
        blocks[0],
        blocks[2],
    ]
