import base64
import gzip
import hashlib
import io

import pyarrow as pa
import pytest

from tests.llm.corpora import create_df, sort_rows, generate_text
from tripmart.llm import queries, warc
from tripmart.llm.warc_format import read_chunks

SCHEMA = "page_id long, url string, html string"

# Synthetic pages; some attempt to inject WARC headers or record delimiters.
LONG_TEXT = generate_text(0, 40_000) + "é"
PAGES = [
    (1, "http://a.test/", "<p>same</p>"),
    (9, "http://b.test/\r\nWARC-Type: forged", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (2, "http://c.test/é", None),
    (3, "", ""),
    (4, "http://d.test/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    (5, "http://e.test/", LONG_TEXT),
    (6, "http://f.test/", "twice"),
    (6, "http://f.test/", "twice"),
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_records(pages, min_bytes=0):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            key
            for key, _, other in pages
            if key is not None and (other or "").encode() == payload
        )
        type_and_ref = (
            ("response", None)
            if canonical_id == page_id or len(payload) < min_bytes
            else ("revisit", canonical_id)
        )
        yield page_id, len(payload), digest(payload), *type_and_ref


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_round_trip_with_revisits_and_edge_cases(spark, tmp_path, min_bytes):
    chunks = warc.build_page_records(
        create_df(spark, PAGES, SCHEMA), min_revisit_bytes=min_bytes, chunk_bytes=1000
    )
    files = warc.write_archives(
        chunks, str(tmp_path), in_order=True, max_file_bytes=600
    ).collect()
    assert len(files) > 2 and sum(file.records for file in files) == len(PAGES)
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in tmp_path.iterdir()
    )
    index = warc.index_records(
        warc.read_archives(spark, str(tmp_path), chunk_bytes=777)
    ).where("intact")
    actual = index.selectExpr(
        "int(page_id)",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "int(refers_to)",
    )
    assert sort_rows(actual.collect()) == sort_rows(expected_records(PAGES, min_bytes))
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks, str(tmp_path))


def test_shuffled_chunks_are_read_in_order_with_running_digests(spark, tmp_path):
    chunks = warc.build_page_records(
        create_df(spark, [(5, "http://e.test/", LONG_TEXT)], SCHEMA), chunk_bytes=5000
    )
    warc.write_archives(chunks.repartition(3), str(tmp_path / "new folder"))
    rows = warc.read_archives(
        spark, str(tmp_path / "new folder"), chunk_bytes=30_000
    ).collect()
    payload = LONG_TEXT.encode()
    assert b"".join(row.data for row in rows) == payload
    for chunk_no, row in enumerate(rows):
        assert (row.chunk_no, row.is_last) == (chunk_no, row is rows[-1])
        assert (
            row.running_digest == f"sha1:{digest(payload[: 30_000 * (chunk_no + 1)])}"
        )


def test_abandoned_attempts_do_not_drop_or_duplicate_records(spark, tmp_path):
    pages = [
        (page_id, "http://a.test/", generate_text(page_id, 2000 if page_id % 2 else 5))
        for page_id in range(8)
    ]
    chunks = (
        warc.build_page_records(create_df(spark, pages, SCHEMA))
        .toArrow()
        .sort_by("page_id")
    )

    def run_attempt(order):
        temp_archives = warc.write_temp_archives(
            chunks.take(order).to_batches(), f"file:{tmp_path}", 0, 3000, 4
        )
        return [pa.record_batch(archive) for archive in temp_archives]

    abandoned = run_attempt([1, 3, 5, 7, 0, 2, 4, 6])
    accepted = run_attempt([0, 1, 2, 3, 4, 5, 6, 7])
    assert len(abandoned) > len(accepted)
    list(warc.publish_drafts(accepted[:2]))
    run_attempt([7, 6, 5, 4, 3, 2, 1, 0])
    list(warc.publish_drafts(accepted))
    actual = warc.read_archives(spark, str(tmp_path)).collect()
    assert sorted(int(row.page_id) for row in actual) == list(range(8))


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(
        warc.build_page_records(create_df(spark, [], SCHEMA)), str(tmp_path)
    )
    assert warc.index_records(warc.read_archives(spark, str(tmp_path))).count() == 0


def test_reads_third_party_records_and_rejects_corrupt_records():
    # A synthetic record, deliberately corrupted below.
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: a\r\n b\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    chunks = [
        (row["record_type"], row["url"], row["data"])
        for row in read_chunks(io.BytesIO(record * 2), 4)
    ]
    assert chunks == [("resource", "a b", b"hell"), ("resource", "a b", b"o")] * 2
    for corrupted in (record[:-6], record[1:], record.replace(b"Length", b"Size")):
        with pytest.raises(ValueError):
            list(read_chunks(io.BytesIO(corrupted), 4))


def test_archived_pages_match_source_pages(spark, small_data):
    pages = (
        queries.read_table(spark, small_data, "pages")
        .select("page_id", "url", "html")
        .collect()
    )
    assert sort_rows(queries.archived_pages(spark, small_data).collect()) == sort_rows(
        expected_records(pages)
    )
