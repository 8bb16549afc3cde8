"""Read WARC records from ZIP packages (WACZ) using byte-range reads, without extracting the archives.

`read_index` parses each package's ZIP directory, finds its stored WARC members and its indexes, and
returns one row per record with the record's offset and length. Filter these rows as needed;
`read_records` then fetches only their byte ranges, splitting large packages across many tasks.
Executors open packages through PyArrow's file systems.
"""

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from meterlens.llm import zip_directory
from meterlens.llm.frames import keep
from meterlens.llm.joins import salted_join, collect_salt_bitmap

PAGE_ID_HEADER = "WARC-Page-ID"
GZIP_BITS = 16 + zlib.MAX_WBITS
SPLIT_BYTES = 4 << 20

_INDEX_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "url": pa.string(),
        "mime": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)
_CORRUPTION_ERRORS = (ValueError, KeyError, zlib.error)
_BATCH_ROWS, _BATCH_BYTES = 4096, 8 << 20


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and the path within it."""
    if re.match("file:|/", path):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def list_packages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the `path` of every package under a directory, without reading file contents."""
    return spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    ).select("path")


def read_index(packages: DataFrame) -> DataFrame:
    """Return one `(path, url, mime, offset, length, problem)` row per indexed record in each distinct, non-null path.

    Corrupt packages, packages without an index, and entries that point outside a stored member produce
    a row with `problem` set. A file that cannot be opened fails the task so that Spark retries it.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        return _to_record_batches(
            (
                entry | {"path": path}
                for path in paths
                for entry in _read_index_entries(path)
            ),
            _INDEX_ENTRY_SCHEMA,
        )

    paths = (
        packages.select("path")
        .dropna()
        .repartition(_num_partitions(packages), "path")
        .distinct()
    )
    return paths.mapInArrow(read_partition, from_arrow_schema(_INDEX_ENTRY_SCHEMA))


def read_records(
    entries: DataFrame, payloads: bool = True, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the record for each `read_index` row, with its payload size, SHA-1 digest and, optionally, payload.

    The payload is the body after the HTTP headers. Revisit records have no payload, only a declared digest.
    Truncated records, digest mismatches and entries that already have a `problem` produce a row with `problem` set.
    """

    def fetch_records(index_entries: Iterable[dict]) -> Iterator[dict]:
        for path, package_entries in groupby(
            index_entries, lambda entry: entry["path"]
        ):
            file_system, location = resolve_filesystem(path)
            with file_system.open_input_file(location) as file:
                for contiguous_entries in _group_contiguous_entries(
                    package_entries, split_bytes
                ):
                    yield from _read_contiguous_records(
                        file, contiguous_entries, payloads
                    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            fetch_records(entry for batch in batches for entry in batch.to_pylist()),
            _RECORD_SCHEMA,
        )

    byte_ranges = entries.select("path", "offset", "length", "problem")
    splits = byte_ranges.repartition(
        _num_partitions(entries), "path", expr(f"offset div {split_bytes}")
    )
    return splits.sortWithinPartitions("path", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop payloads and join each revisit to its response to get `payload_bytes` and the page id as `refers_to`.

    Both columns are null if the referenced response is not in `records`.
    """
    metadata = keep(records.drop("payload"), "warc-records")
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = metadata.where(is_revisit).drop("payload_bytes")
    responses = (
        metadata.where("record_type = 'response'")
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("payload_bytes"),
        )
        .join(
            revisits.groupBy("refers_to_record").agg(collect_salt_bitmap("offset")),
            "refers_to_record",
        )
    )
    resolved = salted_join(revisits, responses, "refers_to_record", "offset", "left")
    return metadata.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _num_partitions(df: DataFrame) -> int:
    """Return an explicit partition count so that Spark does not coalesce these small but I/O-heavy partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("payload") or b"")
        if len(batch) >= _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


def _read_index_entries(path: str) -> Iterator[dict]:
    file_system, location = resolve_filesystem(path)
    with file_system.open_input_file(location) as file:
        try:
            members = list(zip_directory.iter_members(file))
            indexes = [
                member
                for member in members
                if re.search(r"\.cdxj?(\.gz)?$", member.name)
            ]
            if not indexes:
                raise ValueError("the package has no index")
            warc_ranges = {
                member.name.rpartition("/")[2]: (
                    zip_directory.get_data_offset(file, member),
                    member.stored_size,
                )
                for member in members
                if member.method == zip_directory.STORED
                and re.search(r"\.warc(\.gz)?$", member.name)
            }
            for index in indexes:
                lines = (
                    line
                    for line in _read_index_lines(file, index)
                    if line.strip() and not line.startswith(b"!meta ")
                )
                yield from (_parse_cdxj_line(line, warc_ranges) for line in lines)
        except _CORRUPTION_ERRORS as error:
            yield {"problem": str(error)}


def _read_index_lines(
    file: pa.NativeFile, index: zip_directory.ZipMember
) -> Iterator[bytes]:
    chunks = zip_directory.read_member(file, index)
    partial_line = b""
    for chunk in (
        zip_directory.inflate(chunks, GZIP_BITS)
        if index.name.endswith(".gz")
        else chunks
    ):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _parse_cdxj_line(line: bytes, warc_ranges: dict[str, tuple[int, int]]) -> dict:
    """Parse a CDXJ line, `key timestamp {fields}`, making its offset relative to the start of the package."""
    try:
        fields = json.loads(line.split(b" ", 2)[-1])
        name = fields["filename"].rpartition("/")[2]
        offset = int(fields["offset"])
        length = int(fields["length"])
    except (*_CORRUPTION_ERRORS, TypeError):
        return {"problem": "an index line is not CDXJ"}
    start, size = warc_ranges.get(name, (0, 0))
    if not 0 <= offset < offset + length <= size:
        return {
            "url": fields.get("url"),
            "problem": f"the record is not within a stored member named {name}",
        }
    return {
        "url": fields.get("url"),
        "mime": fields.get("mime"),
        "offset": start + offset,
        "length": length,
    }


def _group_contiguous_entries(
    entries: Iterable[dict], max_bytes: int
) -> Iterator[list[dict]]:
    """Group entries with contiguous byte ranges so that each group can be fetched in one request."""
    group: list[dict] = []
    for entry in entries:
        both_valid = group and not (entry["problem"] or group[-1]["problem"])
        is_contiguous = (
            both_valid and entry["offset"] == group[-1]["offset"] + group[-1]["length"]
        )
        if group and not (
            is_contiguous and entry["offset"] - group[0]["offset"] < max_bytes
        ):
            yield group
            group = []
        group.append(entry)
    yield group


def _read_contiguous_records(
    file: pa.NativeFile, entries: list[dict], payloads: bool
) -> Iterator[dict]:
    if entries[0]["problem"]:
        yield from entries
        return
    start = entries[0]["offset"]
    data = file.read_at(entries[-1]["offset"] + entries[-1]["length"] - start, start)
    for entry in entries:
        pos = entry["offset"] - start
        try:
            yield entry | parse_record(data[pos : pos + entry["length"]]) | (
                {} if payloads else {"payload": None}
            )
        except _CORRUPTION_ERRORS as error:
            yield entry | {"problem": f"damaged record: {error}"}


def parse_record(raw: bytes) -> dict:
    """Parse a single gzipped or uncompressed WARC record into a dict of fields."""
    if raw.startswith(b"\x1f\x8b"):
        raw = zlib.decompress(raw, GZIP_BITS)
    raw_headers, _, body = raw.partition(b"\r\n\r\n")
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or len(body) < int(headers["content-length"]):
        raise ValueError("no WARC header, or a block that is cut off")
    page_id = headers.get(PAGE_ID_HEADER.lower(), "")
    record = {
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "page_id": (
            int(page_id)
            if re.fullmatch(r"-?[0-9]+", page_id) and -(2**63) <= int(page_id) < 2**63
            else None
        ),
        "url": headers.get("warc-target-uri") or None,
        "date": headers.get("warc-date"),
        "payload_digest": _parse_sha1_digest(headers.get("warc-payload-digest", "")),
    }
    if record["record_type"] == "revisit":
        return record
    block = body[: int(headers["content-length"])]
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(b"\r\n\r\n")[2] if is_http else block
    digest = hashlib.sha1(payload).hexdigest()
    if record["payload_digest"] not in (None, digest):
        raise ValueError("the payload fails its digest")
    return record | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _parse_sha1_digest(value: str) -> str | None:
    """Return a SHA-1 digest as hex, or None for other algorithms. Crawlers write either hex or Base32."""
    algorithm, _, digest = value.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(digest, casefold=True).hex()
        if len(digest) == 32
        else digest.lower()
    )
