"""Tests for lossless WARC round trips at any split size. All pages and file corruption are synthetic."""

import gzip
import io
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import random_words
from tests.support import assert_same_rows, make_df
from tillhouse.llm.warc import read_warc, write_warc
from tillhouse.llm.warc_records import (
    ArchiveFile,
    CorruptArchiveError,
    build_compressed_record,
    payload_digest,
)
from tillhouse.plans import joins

SCHEMA = "page_id long, url string, html string"
RESOURCE = {"WARC-Type": "resource"}


def read_record_blocks(archive: bytes, split_bytes: int) -> list[bytes]:
    file = ArchiveFile(io.BytesIO(archive), len(archive), "archive")
    return [
        record.block
        for start in range(0, len(archive), split_bytes)
        for record in file.records(start, start + split_bytes)
    ]


@pytest.mark.parametrize("split", [1, 2, 37, 10_000])
def test_each_record_belongs_to_exactly_one_split(split):
    blocks = [
        Random(size).randbytes(size) + b"\x1f\x8b\x08\r\n\r\n"
        for size in range(0, 300, 20)
    ] + [b""]
    assert (
        read_record_blocks(
            b"".join(build_compressed_record(RESOURCE, block) for block in blocks),
            split,
        )
        == blocks
    )


def test_archive_nested_in_payload_is_not_parsed_as_records():
    nested_records = [
        build_compressed_record(RESOURCE, Random(seed).randbytes(9000))
        for seed in range(20)
    ]
    record = gzip.decompress(
        build_compressed_record(RESOURCE, b"".join(nested_records))
    )
    archive = gzip.compress(record, compresslevel=0) + build_compressed_record(
        RESOURCE, b"last"
    )
    assert nested_records[1] + nested_records[2] in archive
    assert read_record_blocks(archive, 5000) == [b"".join(nested_records), b"last"]


@pytest.mark.parametrize("split", [700, 100_000, 10**6])
@pytest.mark.parametrize("place", [0, 3000, 100_010, -2])
def test_corruption_at_any_offset_raises(split, place):
    archive = bytearray(
        b"".join(
            build_compressed_record(RESOURCE, Random(seed).randbytes(5000))
            for seed in range(40)
        )
    )
    archive[place] ^= 1
    with pytest.raises(CorruptArchiveError):
        read_record_blocks(bytes(archive), split)


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, tmp_path, configure, broadcast_bytes
):
    configure(joins.BROADCAST_BYTES_KEY, broadcast_bytes)
    configure(joins.ROWS_PER_TASK_KEY, 2)
    edge_case_html = "é🌿\r\n\r\nWARC/1.1\r\n\x00"
    long_html = " ".join(random_words(1, 200_000))
    cases = [
        (9, edge_case_html, None),
        (9, edge_case_html, None),
        (-1, edge_case_html, 9),
        (None, edge_case_html, 9),
        (2, None, 3),
        (3, "", None),
    ]
    cases += [(4, long_html, None), (None, "no id", None), (None, "no id", None)]
    pages_df = make_df(
        spark, [(page_id, None, html) for page_id, html, _ in cases], SCHEMA
    )
    output_dir = str(tmp_path / "my 100% archives")
    assert write_warc(
        pages_df.withColumns({"payload": F.lit(1), "content": F.lit(2)}), output_dir
    ) == len(cases)

    expected = []
    for page_id, html, refers_to in cases:
        payload = (html or "").encode()
        type_and_payload = (
            ("response", payload) if refers_to is None else ("revisit", None)
        )
        expected.append(
            (
                page_id,
                refers_to,
                *type_and_payload,
                len(payload),
                payload_digest(payload),
            )
        )
    records_df = read_warc(spark, output_dir, split_bytes=300_000)
    actual_df = records_df.select(
        "page_id",
        "refers_to",
        "record_type",
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    assert_same_rows(actual_df, expected)


def test_output_is_standard_warc_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    pages = [
        (1, "http://a.example/x y\r\nWARC-Type: z", "four"),
        (2, None, "four"),
        (3, "", "abc"),
        (4, "u", "abc"),
    ]
    write_warc(
        make_df(spark, pages, SCHEMA).coalesce(1), str(tmp_path), min_revisit_bytes=4
    )
    content = gzip.decompress((tmp_path / "part-000000.warc.gz").read_bytes())
    assert content.startswith(
        b"WARC/1.1\r\nWARC-Type: revisit\r\n"
    ) and content.endswith(b"\r\n\r\nabc\r\n\r\n")
    assert b"WARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5" in content

    revisit, *responses = read_warc(spark, str(tmp_path)).collect()
    assert (
        revisit.url == "http://a.example/x%20y%0D%0AWARC-Type:%20z"
        and responses[0].url == "about:blank"
    )
    assert revisit.refers_to_record == responses[0].record_id
    assert [record.record_type for record in responses] == ["response"] * 3
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, pages, SCHEMA), str(tmp_path))


def test_preserves_payloads_from_third_party_crawlers(spark, tmp_path):
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Target-URI": "<http://a.example/>",
        "Content-Type": "\r\n\tapplication/http",
    }
    http_headers = [
        b"HTTP/1.0 200 OK\nServer: old\n\n",
        b"HTTP/1.1 200 OK\r\nServer: mixed\n\r\n",
        b"HTTP/1.1 200 OK\r\n\r\n",
    ]
    body = b"\none\n\ntwo\r\n\r\nthree"
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(
            build_compressed_record(warc_headers, header + body)
            for header in http_headers
        )
    )
    assert_same_rows(
        read_warc(spark, str(tmp_path)).select("url", "payload"),
        [("http://a.example/", body)] * 3,
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_warc(make_df(spark, [], SCHEMA), str(tmp_path)) == 0
    assert read_warc(spark, str(tmp_path)).isEmpty()
