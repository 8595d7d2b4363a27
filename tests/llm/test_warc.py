"""Test that pages round-trip through WARC archives. The pages and their corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import re
from collections import Counter

import pytest
from pyspark.errors import PythonException

from stockhouse.llm.queries import CAPTURED_AT, archived_pages
from stockhouse.llm.warc import read_warc, resolve_revisits, write_warc
from stockhouse.llm.warc_records import (
    CorruptRecordError,
    build_gzip_member,
    read_records,
)
from tests.llm.corpus import random_text, run_reference_sql
from tests.outages import losing_executors
from tests.support import assert_same_table, make_df, collect_multiset

PAGES_SCHEMA = "page_id bigint, url string, html string, digest string"
VALID_MEMBER = build_gzip_member({"WARC-Type": "resource"}, b"intact", level=1)


def _edit_member(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(VALID_MEMBER).replace(old, new))


CORRUPT_MEMBERS = {
    "wrong digest": _edit_member(b"intact", b"edited"),
    "too long": _edit_member(b"Length: 6", b"Length: 7"),
    "too short": _edit_member(b"Length: 6", b"Length: 5"),
    "no length": _edit_member(b"Length: 6", b"Length: -6"),
    "no version": _edit_member(b"WARC/1.1", b"HTTP/1.1"),
    "two records in one member": gzip.compress(gzip.decompress(VALID_MEMBER) * 2),
    "cut off": VALID_MEMBER[:-20],
    "wrong checksum": VALID_MEMBER[:-8] + bytes(8),
    "not gzip": b"noise" * 9000,
}


@pytest.mark.parametrize("damage", CORRUPT_MEMBERS)
def test_reader_reports_corrupt_records_and_continues(damage):
    corrupt_member = CORRUPT_MEMBERS[damage]
    records = list(
        read_records(
            io.BytesIO(VALID_MEMBER + corrupt_member + VALID_MEMBER + corrupt_member)
        )
    )
    assert [record.payload for record in records] == [b"intact", None, b"intact", None]
    assert [record.stored_bytes for record in records] == [
        len(VALID_MEMBER),
        len(corrupt_member),
    ] * 2
    assert [bool(record.problem) for record in records] == [False, True] * 2


def test_reads_large_records_from_third_party_writers():
    payload = random.Random(1).randbytes(300_000) + bytes(3_000_000)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = b"HTTP/1.0 200 OK\r\n\r\n" + payload
    header = f"WARC/1.0\r\ncontent-type: application/http;\r\n msgtype=response\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
    member = gzip.compress(
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )
    first, second = read_records(io.BytesIO(member + VALID_MEMBER))
    assert (first.payload, second.offset) == (payload, len(member))


def test_edge_case_pages_round_trip(spark, tmp_path):
    duplicate_html = "é" * 50
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    expected = [
        (5, duplicate_html, "revisit", -3),
        (5, duplicate_html, "revisit", -3),
        (-3, duplicate_html, "response", None),
        (-3, duplicate_html, "response", None),
        (None, duplicate_html, "response", None),
        (6, "x" * 99, "response", None),
        (7, "x" * 99, "response", None),
        (8, None, "response", None),
        (9, fake_record, "response", None),
        (10, random_text(random.Random(1), 100_000), "response", None),
    ]
    urls = {8: None, 9: "http://made.up/a b\r\nWARC-Type: ก"}
    pages = [
        (page_id, urls.get(page_id, "http://made.up"), html, "clash")
        for page_id, html, *_ in expected
    ]
    files = write_warc(
        make_df(spark, PAGES_SCHEMA, pages), str(tmp_path), CAPTURED_AT, file_bytes=900
    ).collect()
    assert sum(file.records for file in files) == len(pages) and len(files) > 2
    assert all(
        gzip.decompress((tmp_path / file.file).read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in files
    )

    records = resolve_revisits(read_warc(spark, str(tmp_path)))
    assert collect_multiset(
        records, "page_id", "payload", "record_type", "refers_to"
    ) == Counter(
        (page_id, (html or "").encode(), *rest) for page_id, html, *rest in expected
    )
    assert ("http://made.up/a%20b%0D%0AWARC-Type:%20ก",) in collect_multiset(
        records, "url"
    )


def test_corrupt_archive_fails_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "made-up.warc.gz").write_bytes(
        CORRUPT_MEMBERS["wrong digest"] + VALID_MEMBER
    )
    problems = collect_multiset(
        read_warc(spark, str(tmp_path), strict=False), "problem"
    )
    assert problems == {("warc-block-digest does not match",): 1, (None,): 1}
    with pytest.raises(PythonException, match="at byte 0"):
        read_warc(spark, str(tmp_path)).collect()


def test_writes_valid_archives_despite_executor_loss_and_detects_missing_files(
    spark, tmp_path
):
    rng = random.Random(2)
    payloads = [random_text(rng, rng.randint(1, 30)) for _ in range(60)]
    pages = [
        (page_id, "http://made.up", rng.choice(payloads), None)
        for page_id in rng.sample(range(900), 400)
    ]
    with losing_executors(spark):
        files = write_warc(
            make_df(spark, PAGES_SCHEMA, pages).repartition(3, "html"),
            str(tmp_path),
            CAPTURED_AT,
        ).collect()
        records = collect_multiset(
            resolve_revisits(read_warc(spark, str(tmp_path))),
            "page_id",
            "payload",
            "refers_to",
        )

    original_ids = {
        html: page_id
        for page_id, _, html, _ in sorted(pages, reverse=True)
        if len(html) >= 100
    }
    expected = [
        (
            page_id,
            html.encode(),
            original_ids[html] if original_ids.get(html, page_id) != page_id else None,
        )
        for page_id, _, html, _ in pages
    ]
    assert records == Counter(expected)
    decompressed = b"".join(
        gzip.decompress((tmp_path / file.file).read_bytes()) for file in files
    )
    raw_records = re.findall(
        rb"Page-ID: (\d+)\r\n.*?HTTP/1.1 200 OK.*?\r\n\r\n(.*?)\r\n\r\n",
        decompressed,
        re.DOTALL,
    )
    assert Counter(raw_records) == Counter(
        (b"%d" % page_id, html if refers_to is None else b"")
        for page_id, html, refers_to in expected
    )

    (tmp_path / files[0].file).unlink()
    with pytest.raises(CorruptRecordError, match="missing"):
        read_warc(spark, str(tmp_path))
    assert collect_multiset(
        read_warc(spark, str(tmp_path), strict=False).dropna(subset="problem"), "file"
    ) == {(files[0].file,): 1}


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(make_df(spark, PAGES_SCHEMA, []), str(tmp_path), CAPTURED_AT)
    assert resolve_revisits(read_warc(spark, str(tmp_path))).collect() == []


def test_sample_data_matches_reference_sql(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    assert_same_table(
        archived_pages(spark, sf_dir).toArrow(),
        run_reference_sql("archived_pages", sf_dir),
    )
