"""Test WARC archive round trips, format compliance and dictionary compression."""

import base64
import datetime as dt
import hashlib
import struct

import pytest
import zstandard

from screenledger.llm import plans
from screenledger.llm.warc import read_archives, write_archives
from tests.llm.support import pages, read_sample_rows
from tests.support import assert_rows, sample_dir


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_sample_pages_round_trip(spark):
    payloads = {
        row["page_id"]: row["html"].encode() for row in read_sample_rows("pages")
    }
    first_page_ids = {
        payload: page_id for page_id, payload in sorted(payloads.items(), reverse=True)
    }
    expected = [
        (page_id, len(payload), sha1(payload))
        + (
            ("response", None)
            if first_page_ids[payload] == page_id
            else ("revisit", first_page_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]
    assert_rows(plans.archive_pages(spark, sample_dir("sf0.01")), expected)


def test_archives_are_retained_only_in_explicit_output_dir(spark, tmp_path):
    session = spark.newSession()
    checkpoint_dir = tmp_path / "work"
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(checkpoint_dir))
    for output_dir in (None, tmp_path):
        assert plans.archive_pages(
            session, sample_dir("sf0.001"), output_dir=output_dir
        ).count()
    assert len(list(checkpoint_dir.iterdir())) == 2
    assert {file.parent.name for file in tmp_path.rglob("*.warc.zst")} == {"archives"}


def test_edge_case_pages_and_revisits_round_trip(spark, tmp_path):
    # Synthetic test data: a payload and a URL that mimic WARC record headers.
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_html = "<p>long</p>" * 500_000
    rows = [
        (5, "http://a/5", warc_like_html),
        (2, "http://a/\r\nWARC-Type: x", warc_like_html),
        (None, "http://a/none", warc_like_html),
        (3, None, None),
        (4, "", ""),
        (6, "http://a/second", long_html),
        (6, "http://a/first", long_html),
        (7, "http://a/7", "twice"),
        (7, "http://a/7", "twice"),
    ]
    expected = [
        (5, "http://a/5", warc_like_html, 2),
        (2, "http://a/%0D%0AWARC-Type:%20x", warc_like_html, None),
        (None, "http://a/none", warc_like_html, 2),
        (3, "about:blank", "", None),
        (4, "", "", 3),
        (6, "http://a/second", long_html, 6),
        (6, "http://a/first", long_html, None),
        (7, "http://a/7", "twice", None),
        (7, "http://a/7", "twice", 7),
    ]
    output_dir = str(tmp_path / "with space")
    write_archives(pages(spark, rows), output_dir)
    assert read_archives(spark, output_dir).select(
        "record_id"
    ).distinct().count() == len(rows)
    assert_rows(
        read_archives(spark, output_dir).drop("file", "record_id"),
        [
            (
                "revisit" if refers_to else "response",
                page_id,
                url,
                None if refers_to else payload,
            )
            + (len(payload), sha1(payload), refers_to)
            for page_id, url, html, refers_to in expected
            for payload in [html.encode()]
        ],
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    write_archives(pages(spark, rows), str(tmp_path / "out"), min_revisit_bytes=4)
    records_df = read_archives(spark, str(tmp_path / "out")).select(
        "page_id", "refers_to"
    )
    assert_rows(records_df, [(1, None), (2, None), (3, None), (4, 3)])


def test_records_decompress_independently_with_embedded_dictionary(spark, tmp_path):
    html_by_id = {row["page_id"]: row["html"] for row in read_sample_rows("pages")}
    index = write_archives(
        pages(
            spark,
            [
                (page_id, f"http://a/{page_id}", text)
                for page_id, text in html_by_id.items()
            ],
        ),
        str(tmp_path / "out"),
        captured_at=dt.datetime(2020, 1, 2, 3, 4, 5),
        dictionary_bytes=8000,
        dictionary_records=100,
        file_bytes=30_000,
    ).collect()
    files = {
        path.name: path.read_bytes() for path in (tmp_path / "out").glob("*.warc.zst")
    }
    assert len(files) > 8 and set(files) == {entry.file for entry in index}
    size_without_dictionary = 0
    for page_id, file, offset, length in index:
        magic, size = struct.unpack_from("<II", files[file])
        dictionary = zstandard.ZstdCompressionDict(files[file][8 : 8 + size])
        frame = files[file][offset : offset + length]
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2020-01-02T03:04:05Z" in record
        )
        assert record.endswith(html_by_id[page_id].encode() + b"\r\n\r\n")
        size_without_dictionary += len(zstandard.compress(record))
    assert sum(entry.length for entry in index) < 0.8 * size_without_dictionary


@pytest.mark.parametrize(
    ("digest", "length", "complaint"),
    [(b"other", 3, "contradicts"), (b"abc", 30, "cut short")],
)
def test_read_fails_on_corrupt_record(spark, tmp_path, digest, length, complaint):
    # The record is synthetic and deliberately corrupt.
    header = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha1:{sha1(digest)}\r\n"
    record = f"{header}Content-Length: {length}\r\n\r\nabc\r\n\r\n"
    (tmp_path / "a.warc.zst").write_bytes(zstandard.compress(record.encode()))
    with pytest.raises(Exception, match=complaint):
        read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("size", [110 << 10, 100], ids=["trained", "raw content"])
def test_single_page_archive_includes_dictionary(spark, tmp_path, size):
    write_archives(
        pages(spark, [(1, "u", "abc")]), str(tmp_path / "out"), dictionary_bytes=size
    )
    (content,) = [path.read_bytes() for path in (tmp_path / "out").glob("*.warc.zst")]
    magic, length = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D and 0 < length <= size
    assert (zstandard.ZstdCompressionDict(content[8 : 8 + length]).dict_id() != 0) == (
        size > 100
    )
    assert_rows(
        read_archives(spark, str(tmp_path / "out")).select("payload"), [(b"abc",)]
    )


def test_read_fails_on_truncated_or_missing_file(spark, tmp_path):
    output_dir = tmp_path / "out"
    pages_df = pages(spark, [(n, "u", f"page {n}") for n in range(250)])
    entry = (
        write_archives(pages_df.coalesce(1), str(output_dir))
        .filter("page_id = 100")
        .first()
    )
    content = (output_dir / entry.file).read_bytes()
    truncation_cases = {
        entry.offset + entry.length // 2: "frame is cut short",
        entry.offset + entry.length - 1: "frame is cut short",
        entry.offset: "has 100 records, but 250",
        20: "dictionary is cut short",
    }
    for length, expected_error in truncation_cases.items():
        (output_dir / entry.file).write_bytes(content[:length])
        with pytest.raises(Exception, match=expected_error):
            read_archives(spark, str(output_dir)).collect()
    (output_dir / entry.file).unlink()
    with pytest.raises(Exception, match="in the manifest, but missing"):
        read_archives(spark, str(output_dir)).collect()


def test_empty_input_writes_no_archives_and_existing_directory_is_not_overwritten(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    assert_rows(write_archives(pages(spark, []), output_dir), [])
    assert_rows(read_archives(spark, output_dir), [])
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, []), output_dir)
