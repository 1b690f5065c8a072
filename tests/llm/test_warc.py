import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from fieldops.jobs import get_reference_sql
from fieldops.llm import warc, warc_files
from fieldops.llm.queries import archived_pages
from fieldops.sources.literals import literal_frame
from tests.llm.support import pages, generate_prose, with_clashing_columns
from tests.support import query_duckdb, assert_same_rows, read_records

# Synthetic page whose content mimics a WARC record boundary.
HTML_WITH_WARC_HEADER = "<p>é\x00</p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
EDGE_CASE_PAGES = [
    (7, "http://a.example/7", HTML_WITH_WARC_HEADER),
    (3, "http://a.example/é?x=%20", HTML_WITH_WARC_HEADER),
    (3, "http://a.example/é?x=%20", HTML_WITH_WARC_HEADER),
    (None, None, HTML_WITH_WARC_HEADER),
    (0, None, None),
    (5, "", ""),
    (6, "http://a.example/long", generate_prose("page", 700_000)),
    (None, "http://a.example/no-id", "<p>alone</p>"),
]


def read_zstd_frames(path: Path) -> tuple[bytes, list[bytes]]:
    """Return a file's compression dictionary and decompressed frames, using only Zstandard."""
    content = path.read_bytes()
    magic, size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = content[8 : 8 + size]
    remaining = content[8 + size :]
    frames = []
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    while remaining:
        frame_decoder = decompressor.decompressobj()
        frames.append(frame_decoder.decompress(remaining))
        remaining = frame_decoder.unused_data
    return dictionary, frames


def test_edge_case_pages_round_trip(spark, tmp_path, as_if_large):
    rows = EDGE_CASE_PAGES + [
        (n, f"http://hot.example/{n}", "<p>hot</p>") for n in range(100, 400)
    ]
    input_df = with_clashing_columns(pages(spark, rows))

    manifest = warc.write_archives(input_df, str(tmp_path / "a folder"))
    records = warc.resolve_revisits(warc.read_archives(manifest)).collect()

    assert_same_rows(
        [(row.page_id, row.url, row.payload.decode()) for row in records],
        [(page_id, url, html or "") for page_id, url, html in rows],
    )
    assert_same_rows(
        [
            (row.page_id, row.original_page_id)
            for row in records
            if row.record_type == "revisit"
        ],
        [(7, 3), (3, 3), (None, 3), (5, 0), *((n, 100) for n in range(101, 400))],
    )
    assert len({row.record_id for row in records}) == len(rows)


def test_archived_pages_matches_reference_sql(spark, tmp_path, sample):
    rows = [tuple(page.values()) for page in read_records(sample, "pages")]
    rows += [(-1 - n, url, html) for n, url, html in rows[::7]] + [
        (900, None, None),
        (901, "", ""),
    ]
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    sql_template = (
        f"WITH pages AS (FROM '{tmp_path}/pages.parquet/*.parquet') FROM ({{}})"
    )

    report = archived_pages(spark, str(tmp_path)).toArrow()

    expected = query_duckdb(
        str(tmp_path), sql_template.format(get_reference_sql(archived_pages))
    )
    assert report.schema.names == expected.schema.names
    assert_same_rows(report, expected)


def test_writes_trained_dictionary_then_one_frame_per_record(tmp_path, sample):
    payloads = [page["html"].encode() for page in read_records(sample, "pages")]
    records = [
        warc_files.encode_record({"WARC-Type": "resource"}, html) for html in payloads
    ]

    count, size = warc_files.write_file(
        f"file:{tmp_path}/x.warc.zst", iter(records), 1 << 30, 3
    )

    dictionary, frames = read_zstd_frames(tmp_path / "x.warc.zst")
    assert frames == records and count == len(records)
    assert zstandard.ZstdCompressionDict(dictionary).dict_id()
    assert size < 0.95 * sum(len(zstandard.compress(record)) for record in records)
    assert [path.stat().st_size for path in tmp_path.iterdir()] == [size]


def test_small_payloads_are_not_deduplicated_and_full_files_roll_over(spark, tmp_path):
    rows = [
        (n, "http://a.example/a b\r\nX: y", generate_prose(n // 2, 300 * (n > 5)))
        for n in range(40)
    ]
    manifest = warc.write_archives(
        pages(spark, rows), str(tmp_path), 1, max_file_bytes=4000
    )

    records = warc.read_archives(manifest).collect()

    assert {row.page_id for row in records if row.record_type == "revisit"} == {
        *range(7, 40, 2)
    }
    assert {row.url for row in records} == {"http://a.example/a%20b%0D%0AX:%20y"}
    counts = [len(read_zstd_frames(path)[1]) for path in tmp_path.glob("*.warc.zst")]
    assert sum(counts) == 40 and len(counts) == manifest.count() > 4
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(pages(spark, rows), str(tmp_path))


@pytest.mark.parametrize(
    ("digest", "listed", "complaint"),
    [("sha1:AAAA", 1, "damaged"), (None, 2, "not the 2")],
)
def test_digest_or_record_count_mismatch_raises(
    spark, tmp_path, digest, listed, complaint
):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<x>",
        "WARC-Payload-Digest": digest,
    }
    path = f"file:{tmp_path}/x.warc.zst"
    warc_files.write_file(
        path, iter([warc_files.encode_record(headers, b"\r\n\r\nx")]), 1 << 20, 3
    )
    with pytest.raises(PythonException, match=complaint):
        warc.read_archives(
            literal_frame(spark, [(path, listed, 1)], warc._MANIFEST_SCHEMA)
        ).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    manifest = warc.write_archives(pages(spark, []), str(tmp_path))
    assert warc.resolve_revisits(warc.read_archives(manifest)).collect() == []
    assert not list(tmp_path.glob("*.warc.zst"))
