"""Test ZIP-packaged web archives (WACZ) using synthetic pages and deliberately corrupted files."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest

from meterlens.llm import queries, queries_sql, warc_reader, warc_writer, zip_directory
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    random_words,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def sha1(html):
    return hashlib.sha1((html or "").encode()).hexdigest()


def make_crawler_record(url, payload):
    """Build a crawler-style WARC record with a Base32 digest, a folded header and no page id."""
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    header = (
        f"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: {url}\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
        f"Content-Type: application/http;\r\n  msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def make_index_line(url, filename, offset, length):
    return f"key 2020 {json.dumps({'url': url, 'filename': filename, 'offset': offset, 'length': length})}\n".encode()


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_central_directory_written_by_zipfile(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {
        "a/é.bin": bytes(range(256)) * 9000,
        "empty": b"",
        "packed": b"text " * 500_000,
    }
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        archive.comment = (
            b"a comment with PK\5\6 and more than twenty-two bytes after it"
        )
        for name, content in contents.items():
            archive.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name == "packed" else zipfile.ZIP_STORED,
            )
    assert (b"PK\6\6" in buffer.getvalue()) == zip64
    file = pa.BufferReader(buffer.getvalue())
    members = zip_directory.iter_members(file)
    assert {
        member.name: b"".join(zip_directory.read_member(file, member))
        for member in members
    } == contents


def test_reads_member_at_offset_beyond_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as sparse_file:
        sparse_file.seek(5 << 30)
        with zipfile.ZipFile(sparse_file, "w") as archive:
            archive.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        (member,) = zip_directory.iter_members(file)
        assert (
            member.header_offset,
            b"".join(zip_directory.read_member(file, member)),
        ) == (5 << 30, b"away")


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "é" * 500
    small_html = "s" * 999
    tied_html = "t" * 1000
    pages = [
        (n, f"http://example.org/{n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    pages += [
        (20, None, large_html),
        (22, "http://example.org/a b\r\nWARC-Type: forged", large_html),
        (None, "", large_html),
    ]
    pages += [
        (30, "u", small_html),
        (31, "u", small_html),
        (40, "u", tied_html),
        (40, "u", tied_html),
        (39, "u", tied_html),
    ]
    pages += [
        (50, "u", "\r\n\r\nWARC/1.1\r\n\r\n"),
        (-51, "u", " ".join(random_words(1, 400_000))),
    ]
    df = documents(
        spark, [(*page, "clash") for page in pages], f"{PAGES_SCHEMA}, digest string"
    )
    packages = warc_writer.write_packages(df, f"file://{tmp_path}", package_bytes=1500)
    assert (
        sum(row.n_records for row in packages.collect())
        == len(pages)
        > packages.count()
        > 3
    )

    records = warc_reader.read_records(
        warc_reader.read_index(packages), split_bytes=1000
    )
    revisits = {20: 22, None: 22, 39: 40}
    assert Counter((row.page_id, row.payload) for row in records.collect()) == Counter(
        (page_id, None if page_id in revisits else (html or "").encode())
        for page_id, _, html in pages
    )
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    resolved = warc_reader.resolve_revisits(records).select(*columns)
    assert Counter(map(tuple, resolved.collect())) == Counter(
        (page_id, len((html or "").encode()), sha1(html))
        + (
            ("revisit", revisits[page_id])
            if page_id in revisits
            else ("response", None)
        )
        for page_id, _, html in pages
    )
    for path in tmp_path.glob("*.wacz"):
        with zipfile.ZipFile(path) as archive:
            assert gzip.decompress(archive.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(archive.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(archive.read(resource['path'])).hexdigest()}"
                )


def test_third_party_and_corrupt_packages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    uncompressed = make_crawler_record("plain", b"first")
    compressed = gzip.compress(make_crawler_record("packed", b"second"))
    corrupted = make_crawler_record("altered", b"third").replace(b"third", b"thirt")
    with zipfile.ZipFile(tmp_path / "with space.wacz", "w") as archive:
        archive.writestr("archive/one.warc", corrupted + uncompressed)
        archive.writestr("archive/two.warc.gz", compressed)
        archive.writestr("archive/deflated.warc", uncompressed, zipfile.ZIP_DEFLATED)
        lines = [
            make_index_line("plain", "one.warc", len(corrupted), len(uncompressed)),
            make_index_line("packed", "two.warc.gz", "0", len(compressed)),
        ]
        archive.writestr("indexes/a.cdx.gz", b"".join(map(gzip.compress, lines)))
        lines = [
            make_index_line("altered", "one.warc", 0, len(corrupted)),
            make_index_line("x", "deflated.warc", 0, 9),
            b"junk",
        ]
        archive.writestr("indexes/b.cdxj", b"".join(lines))
    with zipfile.ZipFile(tmp_path / "unindexed.zip", "w") as archive:
        archive.writestr("one.warc", uncompressed)
    (tmp_path / "cut.wacz").write_bytes(
        (tmp_path / "with space.wacz").read_bytes()[:-30]
    )

    entries = warc_reader.read_index(warc_reader.list_packages(spark, str(tmp_path)))
    assert Counter(
        row.problem or row.payload
        for row in warc_reader.read_records(entries).collect()
    ) == Counter(
        [
            b"first",
            b"second",
            "damaged record: the payload fails its digest",
            "the record is not within a stored member named deflated.warc",
            "an index line is not CDXJ",
            "the package has no index",
            "not a ZIP file, or cut off",
        ]
    )
    assert [
        row.payload
        for row in warc_reader.read_records(entries.where("url = 'plain'")).collect()
    ] == [b"first"]


def test_empty_input(spark, tmp_path):
    packages = warc_writer.write_packages(
        documents(spark, [], PAGES_SCHEMA), str(tmp_path)
    )
    assert (
        warc_reader.resolve_revisits(
            warc_reader.read_records(warc_reader.read_index(packages))
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_corpus_sql(
        queries.archived_pages(spark, data_dir), queries_sql.ARCHIVED_PAGES, data_dir
    )
