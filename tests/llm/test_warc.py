import gzip
import hashlib
import io
from collections import Counter
from random import Random

import pytest
from pyspark.errors import PythonException

from tallystar.llm import jobs, warc
from tallystar.llm.warc_format import encode_record, labelled_digest, read_records
from tests.llm.texts import read_rows

PAGES_SCHEMA = "page_id long, url string, html string, digest string"
LARGE, SMALL = "é" * 500, "x" * 999


def run_archive_pages(spark, tmp_path, pages: list[tuple]) -> Counter:
    pages_df = spark.createDataFrame(
        [(*page, "extra") for page in pages], PAGES_SCHEMA
    ).coalesce(2)
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    return Counter(map(tuple, jobs.archive_pages(spark, str(tmp_path)).collect()))


def test_large_duplicates_become_revisits_of_max_page_id_and_edge_cases_are_archived(
    spark, tmp_path
):
    pages = [
        (1, "http://example.com/a\r\nWARC-Type: forged", LARGE),
        (2, None, LARGE),
        (2, None, LARGE),
        (None, "", LARGE),
        (3, "http://example.com/ü", LARGE),
        (3, "http://example.com/ü", LARGE),
        (4, "u", SMALL),
        (5, "u", SMALL),
        (6, "u", None),
        (7, "u", "\r\n\r\nWARC/1.1\r\n\r\n"),
        (8, "u", Random(0).randbytes(3 << 20).hex()),
    ]
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = html == LARGE and page_id != 3
        type_and_reference = ("revisit", 3) if is_revisit else ("response", None)
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert run_archive_pages(spark, tmp_path, pages) == Counter(expected)


def test_empty_input_returns_no_records(spark, tmp_path):
    assert not run_archive_pages(spark, tmp_path, [])


def test_archives_round_trip_and_are_valid_gzip(spark, sample, tmp_path):
    archive_dir = tmp_path / "with space"
    pages_df = jobs.read_table(spark, sample, "pages")
    warc.write_archives(pages_df, str(archive_dir))
    records = warc.read_archives(spark, str(archive_dir)).collect()
    actual = [(int(r.fields["page-id"]), r.payload.decode()) for r in records]
    assert sorted(actual) == sorted(read_rows(sample, "pages", "page_id", "html"))
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.iterdir()
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: response") == len(records)
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(archive_dir))


def replace_in_gzip_member(member: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member).replace(old, new))


# One valid record, plus deliberately corrupted records keyed by their expected error text.
VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"some text")
CORRUPT_RECORDS = {
    "block-digest": replace_in_gzip_member(VALID_RECORD, b"some", b"same"),
    "payload-digest": encode_record(
        {"WARC-Payload-Digest": labelled_digest(b"other")}, b"text"
    ),
    "Content-Length": replace_in_gzip_member(VALID_RECORD, b"Length: 9", b"Length: 8"),
    "version": replace_in_gzip_member(VALID_RECORD, b"WARC/1.1", b"HTTP/1.1"),
    "damaged": VALID_RECORD[:30] + bytes(9) + VALID_RECORD[39:],
    "truncated": VALID_RECORD[:-12],
}


@pytest.mark.parametrize("problem", CORRUPT_RECORDS)
def test_reports_corrupt_record_and_reads_adjacent_records(problem):
    first, corrupt, last = read_records(
        io.BytesIO(VALID_RECORD + CORRUPT_RECORDS[problem] + VALID_RECORD)
    )
    assert first.payload == last.payload == b"some text"
    assert problem in corrupt.problem and corrupt.payload is None
    assert (corrupt.offset, last.offset) == (
        len(VALID_RECORD),
        len(VALID_RECORD) + len(CORRUPT_RECORDS[problem]),
    )


def test_read_archives_is_strict_by_default(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(VALID_RECORD + CORRUPT_RECORDS["truncated"])
    assert warc.read_archives(spark, str(tmp_path), strict=False).count() == 2
    with pytest.raises(PythonException, match="truncated"):
        warc.read_archives(spark, str(tmp_path)).collect()
