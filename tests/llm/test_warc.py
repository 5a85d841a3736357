import gzip
import hashlib
from datetime import UTC, datetime

import pytest

from tests.llm.support import (
    frame,
    sort_rows,
    make_text,
    read_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from variantlake.llm import jobs
from variantlake.llm.warc import Archive, ArchiveLayout, write_archive
from variantlake.llm.warc_format import url_key
from variantlake.operators.lookups import LOOKUP_BYTES_SETTING

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_LAYOUT = ArchiveLayout(file_bytes=4000, lines_per_block=4, blocks_per_part=3)


def brute_force_warc_records(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first_id = min(
            (
                other_id
                for other_id, _, other_html in rows
                if other_html == html and other_id is not None
            ),
            default=None,
        )
        original_id = first_id if len(payload) >= 100 and first_id != page_id else None
        record_type = "response" if original_id is None else "revisit"
        yield page_id, record_type, original_id, hashlib.sha256(
            payload
        ).hexdigest(), payload


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_edge_case_pages_round_trip(spark, tmp_path, broadcast_bytes):
    spark = spark.newSession()
    for config_key in LOOKUP_BYTES_SETTING, "spark.sql.autoBroadcastJoinThreshold":
        spark.conf.set(config_key, broadcast_bytes)
    warc_like_html = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 9
    htmls = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        make_text(300_000, 1),
        *[warc_like_html] * 40,
    ]
    urls = [None, "", "no scheme", "http://a.test/x y\r\nWARC-Type: z"]
    urls += ["http://É.test/", "http://a.test/" + "p" * 9000]
    rows = [
        (50 - i, urls[i] if i < len(urls) else "http://hot.test/", html)
        for i, html in enumerate(htmls)
    ]
    rows += [
        rows[-1],
        rows[-2],
        (None, "http://a.test/", warc_like_html),
        (None, None, "y" * 200),
        (0, "a://b", "é" * 50),
    ]
    pages_df = with_conflicting_columns(frame(spark, rows, PAGES_SCHEMA))
    write_archive(pages_df, str(tmp_path), layout=SMALL_LAYOUT)
    assert collect_sorted_tuples(
        Archive(spark, str(tmp_path)).captures_of_pages(pages_df).drop("url")
    ) == sort_rows(brute_force_warc_records(rows))


@pytest.fixture(scope="module")
def sites(spark, tmp_path_factory):
    hosts = ["a.test", "www.a.test", "m.a.test", "ab.test", "a.example"]
    archive_dir = tmp_path_factory.mktemp("archive")
    rows = [
        (i, f"http://{hosts[i % 5]}/{i % 20}", make_text(30, i % 90))
        for i in range(100)
    ]
    write_archive(
        frame(spark, rows, PAGES_SCHEMA),
        str(archive_dir),
        datetime(2020, 1, 2, tzinfo=UTC),
        SMALL_LAYOUT,
    )
    return archive_dir


def test_lookups_by_url_and_by_url_key_prefix(spark, sites):
    archive = Archive(spark, str(sites))
    urls_df = frame(
        spark,
        zip(
            ["https://WWW.a.test/1#top", "http://www.a.test/1", "http://z.test/", None]
        ),
        "url string",
    )
    assert sorted(
        row.page_id for row in archive.captures_of_urls(urls_df).collect()
    ) == [1, 21, 41, 61, 81]
    subdomain_captures_df = archive.captures_under(
        frame(spark, [("test,a,",)], "prefix string")
    )
    assert sorted(row.page_id for row in subdomain_captures_df.collect()) == [
        i for i in range(100) if i % 5 in (1, 2)
    ]


def test_writes_standard_warc_files_and_sorted_cdx_index(sites):
    records = b"".join(
        gzip.decompress(path.read_bytes()) for path in sites.glob("files/*.warc.gz")
    )
    assert (
        records.count(b"WARC/1.1\r\n")
        == records.count(b"\r\nWARC-Date: 2020-01-02T00:00:00Z\r\n")
        == 100
    )
    assert (
        records.count(b"WARC-Type: revisit") == 10
        and records.count(make_text(30, 0).encode()) == 1
    )
    index_parts = sorted(
        gzip.decompress(path.read_bytes()).splitlines()
        for path in sites.glob("files/*.cdx.gz")
    )
    index_lines = [line for part in index_parts for line in part]
    assert (
        len(index_parts) > 1
        and len(index_lines) == 100
        and index_lines == sorted(index_lines)
    )


def test_url_key_canonicalizes_urls():
    assert (
        url_key("https://user@WWW.Example.org:8080/A?b=c#d")
        == "org,example,www:8080)/A?b=c"
    )
    assert url_key("http://example.org") == url_key("example.org/") == "org,example)/"


def test_reading_corrupt_archive_raises(spark, tmp_path):
    pages_df = frame(spark, [(1, "http://a.test/", make_text(100, 1))], PAGES_SCHEMA)
    write_archive(pages_df, str(tmp_path))
    (path,) = tmp_path.glob("files/*.warc.gz")
    # Deliberately corrupt the file by zeroing its last 40 bytes.
    path.write_bytes(path.read_bytes()[:-40] + bytes(40))
    with pytest.raises(Exception, match="zlib"):
        Archive(spark, str(tmp_path)).captures_of_pages(pages_df).collect()


def test_write_archive_handles_empty_input(spark, tmp_path):
    write_archive(frame(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert (
        collect_sorted_tuples(
            Archive(spark, str(tmp_path)).captures_under(
                frame(spark, [("",)], "prefix string")
            )
        )
        == []
    )


def test_archive_pages_job_matches_brute_force(spark, sample_dir):
    records = brute_force_warc_records(
        read_rows(sample_dir, "pages", "page_id", "url", "html")
    )
    expected = [
        (page_id, len(payload), digest, record_type, original_id)
        for page_id, record_type, original_id, digest, payload in records
    ]
    assert collect_sorted_tuples(jobs.archive_pages(spark, sample_dir)) == sort_rows(
        expected
    )
