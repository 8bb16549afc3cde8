"""Write web pages as WARC 1.1 records (ISO 28500) to ZIP packages in the WACZ layout.

Each package contains one WARC file and an index of its records' byte ranges. The WARC file is stored
without ZIP compression and each record is gzipped separately, which allows random access to any record.
"""

import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha1, struct

from meterlens.llm.frames import Scratch, spread, write_table
from meterlens.llm.joins import salted_join, collect_salt_bitmap
from meterlens.llm.warc_reader import GZIP_BITS, PAGE_ID_HEADER, resolve_filesystem

MIN_REVISIT_BYTES = 1000
MAX_PACKAGE_BYTES = 1 << 30

# Names and values defined by the WARC and WACZ specifications.
_WARC = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_PAGES = "pages/pages.jsonl"
_PAGES_HEADER = {"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_LEVEL = 3
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_URL_PARTS_PATTERN = re.compile(r"(?:\w+://)?(?:www\.)?([^/?#]*)([^#]*)")


def write_packages(
    pages: DataFrame,
    output_dir: str,
    fetched_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_bytes: int = MAX_PACKAGE_BYTES,
) -> DataFrame:
    """Write one record per `(page_id, url, html)` row and return the saved `(path, n_records)` package manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id is
    written as a response and the others as revisits of it. Rows tied for the highest id are all responses,
    and null ids sort lowest. Null html becomes an empty payload, and a null url becomes an empty string.

    Each task attempt writes its own files, and only successful attempts are recorded in the manifest.
    The manifest is written to `output_dir/packages`, which must not already exist. Read packages through
    the manifest to avoid duplicates from tasks retried after executor loss.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    rows = spread(pages).select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    rows = rows.withColumn("digest", sha1("payload"))
    originals = (
        rows.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("n"),
            collect_salt_bitmap("page_id"),
        )
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, 256)
            for batch in batches
            for offset in range(0, len(batch), 256)
        )
        page_iter = (page for chunk in chunks for page in chunk.to_pylist())
        for first_page in page_iter:
            path = f"{output_dir}/{uuid.uuid4().hex}.wacz"
            n_records = _write_package(
                path, chain([first_page], page_iter), fetched_at, package_bytes
            )
            yield pa.record_batch({"path": [path], "n_records": [n_records]})

    with Scratch(pages.sparkSession, "warc") as scratch:
        joined = salted_join(
            rows,
            scratch.table(originals.where("n > 1").drop("n")),
            "digest",
            "page_id",
            "left",
        )
        return write_table(
            joined.mapInArrow(write_partition, "path string, n_records long"),
            f"{output_dir}/packages",
        )


def _write_package(
    path: str, pages: Iterator[dict], fetched_at: str, package_bytes: int
) -> int:
    """Stream pages into one package until they run out or `package_bytes` is reached. Return the record count."""
    file_system, location = resolve_filesystem(path)
    file_system.create_dir(location.rpartition("/")[0])
    timestamp = re.sub(r"\D", "", fetched_at)
    index_lines = []
    page_lines = [json.dumps(_PAGES_HEADER)]
    warc_size = 0
    checksum = hashlib.sha256()
    with file_system.open_output_stream(
        location, buffer_size=1 << 20
    ) as file, zipfile.ZipFile(file, "w") as package:
        with package.open(_WARC, "w", force_zip64=True) as warc:
            for page in pages:
                url = _escape_header_url(page["url"])
                is_revisit = (
                    bool(page["original"])
                    and page["original"]["page_id"] != page["page_id"]
                )
                record = zlib.compress(
                    _build_warc_record(page, is_revisit, fetched_at),
                    _GZIP_LEVEL,
                    GZIP_BITS,
                )
                entry = {
                    "url": url,
                    "mime": "warc/revisit" if is_revisit else "text/html",
                    "status": "200",
                    "digest": f"sha1:{page['digest']}",
                    "offset": str(warc_size),
                    "length": str(len(record)),
                    "filename": _WARC.rpartition("/")[2],
                }
                index_lines.append(f"{_surt_key(url)} {timestamp} {json.dumps(entry)}")
                page_lines.append(json.dumps({"url": url, "ts": fetched_at}))
                warc_size += warc.write(record)
                checksum.update(record)
                if warc_size >= package_bytes:
                    break
        resources = [_build_resource_entry(_WARC, checksum.hexdigest(), warc_size)]
        for name, lines in ((_INDEX, sorted(index_lines)), (_PAGES, page_lines)):
            content = "".join(f"{line}\n" for line in lines).encode()
            package.writestr(name, content, zipfile.ZIP_DEFLATED, _GZIP_LEVEL)
            resources.append(
                _build_resource_entry(
                    name, hashlib.sha256(content).hexdigest(), len(content)
                )
            )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(manifest))
    return len(index_lines)


def _build_warc_record(page: dict, is_revisit: bool, fetched_at: str) -> bytes:
    size = len(page["payload"])
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    block = http_headers.encode() + (b"" if is_revisit else page["payload"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": fetched_at,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["original"], page["digest"]),
            "WARC-Refers-To-Target-URI": _escape_header_url(page["original"]["url"]),
            "WARC-Refers-To-Date": fetched_at,
        }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['page_id']} {page['url']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_header_url(url: str | None) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url or "")


def _surt_key(url: str) -> str:
    """Return the SURT key used to sort indexes: the URL with its host reversed, e.g. `com,example)/page`."""
    host, path_and_query = _URL_PARTS_PATTERN.match(url.lower()).groups()
    return f"{','.join(reversed(host.split('.')))}){path_and_query or '/'}"


def _build_resource_entry(path: str, sha256: str, size: int) -> dict:
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{sha256}",
        "bytes": size,
    }
