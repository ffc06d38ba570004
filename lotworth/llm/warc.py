"""Read and write web pages as WARC 1.1 archives with deduplicated payloads.

Each record is a separate gzip member, so an index can reference it by offset. Tasks read and write
the files directly through PyArrow's file systems: local and shared disks, HDFS, S3 and GCS.
"""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotworth.llm.groups import with_group_aggregates, salted_lookup_join
from lotworth.session import get_parallelism
from lotworth.sources.storage import qualify_path, write_and_read

RECORDS_DDL = (
    "archive string, offset long, length long, record_id string, record_type string, "
    "page_id long, url string, captured_at timestamp, payload_bytes long, payload_digest string, "
    "refers_to_record string, refers_to long, payload binary"
)
NO_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 16
_BATCH_BYTES = 8 << 20


class ArchiveError(ValueError):
    """Raised when an archive is truncated or a record does not match its headers."""


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    max_archive_bytes: int = 256 << 20,
) -> DataFrame:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html`` to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    becomes the response and the others become revisits. Returns a manifest of each ``archive`` and
    its number of ``records``, which is also saved in the folder once all archives are complete.

    Null html defaults to empty, a null url to ``about:blank``, and a missing timestamp to the Unix
    epoch. Whitespace and non-ASCII characters in URLs are percent-encoded. Null ids sort first, and
    ties are broken by URL and timestamp. Duplicate rows produce identical records. Other columns
    are ignored. A page is never split across archives, and empty input produces no archives.
    """
    folder = qualify_path(pages.sparkSession, folder)
    seconds = F.lit(None) if captured_at is None else F.unix_seconds(captured_at)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    capture = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce("url", F.lit(NO_URL)).alias("url"),
        F.coalesce(seconds, F.lit(0)).alias("seconds"),
    )
    # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
    dedup_key = F.unhex(F.sha2(payload, 256))
    df = pages.select(
        capture.alias("capture"), payload.alias("payload"), dedup_key.alias("key")
    )
    aggregates = {"first": F.min("capture"), "copies": F.count("*")}
    df = with_group_aggregates(
        df, "key", aggregates, "capture", F.col("copies") > 1, "left"
    )
    is_revisit = (F.col("capture") != F.col("first")) & (
        F.length("payload") >= min_revisit_bytes
    )
    df = df.select(
        "capture", "payload", F.when(is_revisit, F.col("first")).alias("original")
    )
    manifest = df.sortWithinPartitions("capture", "payload").mapInArrow(
        partial(_write_partition, folder=folder, max_bytes=max_archive_bytes),
        "archive string, records long",
    )
    return write_and_read(manifest, f"{folder}/manifest")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List every ``archive`` in a folder, for collections without a manifest."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    return files.select(F.col("path").alias("archive"))


def read_archives(archives: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Read the responses and revisits in each ``archive``, using the ``RECORDS_DDL`` schema.

    ``payload_bytes`` and ``payload_digest`` (a base32 SHA-1) describe the full payload, even for a
    revisit. Each response is validated against its digest. Archives are streamed, so a task holds
    only a few records in memory at a time. Other record types are skipped.
    """
    schema = StructType.fromDDL(RECORDS_DDL)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            for row in _read_archive(archive):
                buffered_bytes += len(row["payload"] or b"") + row["length"]
                rows.append(row if with_payloads else row | {"payload": None})
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    num_tasks = min(
        max(archives.count(), 1), 4 * get_parallelism(archives.sparkSession)
    )
    records = (
        archives.select("archive")
        .repartition(num_tasks)
        .mapInArrow(read_partition, schema)
    )
    return records if with_payloads else records.drop("payload")


def restore_pages(records: DataFrame) -> DataFrame:
    """Reconstruct ``page_id``, ``url`` and ``html`` from records read with their payloads.

    A revisit whose response is missing from the records gets null html. The join is salted to
    spread the revisits of a single response across tasks.
    """
    responses = records.where(F.col("record_type") == "response")
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"), "payload"
    )
    revisits = records.where(F.col("record_type") == "revisit").drop("payload")
    location = F.struct("archive", "offset")
    resolved = salted_lookup_join(
        revisits, originals.distinct(), "refers_to_record", location
    )
    columns = ["page_id", "url", F.col("payload").cast("string").alias("html")]
    return responses.select(columns).union(resolved.select(columns))


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write archives to temp files and rename on completion. Task retries reuse the final names."""
    filesystem, path = _resolve_filesystem(folder)
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    members = (gzip.compress(_record(**row), compresslevel=4, mtime=0) for row in rows)
    for file_index, first_member in enumerate(members):
        name = f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        temp_path = f"{path}/.{name}.{uuid.uuid4().hex}.open"
        count = 0
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_READ_BYTES
        ) as stream:
            for member in chain([first_member], members):
                stream.write(member)
                count += 1
                if stream.tell() >= max_bytes:
                    break
        filesystem.move(temp_path, f"{path}/{name}")
        yield pa.record_batch({"archive": [f"{folder}/{name}"], "records": [count]})


def _record(capture: dict, payload: bytes, original: dict | None) -> bytes:
    """Serialise a response, or a revisit of ``original`` with HTTP headers but no payload."""
    digest = _sha1(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialise_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    field_names = ["WARC-Record-ID", "WARC-Target-URI", "WARC-Date", "WARC-Page-ID"]
    fields = {"WARC-Type": "revisit" if original else "response"}
    fields.update(zip(field_names, _capture_identity(digest, **capture)))
    if original:
        field_names = [
            f"WARC-Refers-To{suffix}"
            for suffix in ("", "-Target-URI", "-Date", "-Page-ID")
        ]
        fields.update(zip(field_names, _capture_identity(digest, **original)))
        fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["WARC-Payload-Digest"] = f"sha1:{digest}"
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(block)
    return _serialise_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _capture_identity(
    digest: str, page_id: int | None, url: str, seconds: int
) -> tuple:
    """Derive a record id, URI, date and page id deterministically, so revisits can recompute them."""
    uri = quote(url, safe=punctuation)
    date = f"{datetime.fromtimestamp(seconds, timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{uri} {date} {page_id} {digest}")
    return f"<{record_id.urn}>", uri, date, page_id


def _serialise_headers(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _read_archive(archive: str) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(archive)
    offset = 0
    with filesystem.open_input_stream(path, compression=None) as stream:
        try:
            for length, member in _iter_gzip_members(
                iter(partial(stream.read, _READ_BYTES), b"")
            ):
                if record := _parse_record(member):
                    yield {
                        "archive": archive,
                        "offset": offset,
                        "length": length,
                        **record,
                    }
                offset += length
        except (zlib.error, KeyError, ValueError) as error:
            raise ArchiveError(
                f"Bad record at byte {offset} of {archive}: {error}"
            ) from error


def _iter_gzip_members(chunks: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Yield the compressed length and decompressed content of each member of a gzip stream."""
    decompressor = zlib.decompressobj(31)
    parts = []
    length = 0
    for chunk in chunks:
        while chunk:
            parts.append(decompressor.decompress(chunk))
            length += len(chunk) - len(decompressor.unused_data)
            chunk = decompressor.unused_data
            if decompressor.eof:
                yield length, b"".join(parts)
                decompressor = zlib.decompressobj(31)
                parts = []
                length = 0
    if length:
        raise ValueError("the file ends within it")


def _parse_record(member: bytes) -> dict | None:
    fields, body = _split_headers_and_body(member)
    block = body[: int(fields["content-length"])]
    trailer = body[int(fields["content-length"]) :]
    if trailer != _BLANK_LINE:
        raise ValueError("it is not one record of the stated length")
    if (record_type := fields["warc-type"]) not in ("response", "revisit"):
        return None
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = _split_headers_and_body(block) if is_http else ({}, block)
    algorithm, _, header_digest = fields.get("warc-payload-digest", "").partition(":")
    header_digest = header_digest if algorithm == "sha1" else None
    if record_type == "revisit":
        payload = None
        size = _parse_optional_int(http_headers.get("content-length"))
        digest = header_digest
    else:
        size, digest = len(payload), _sha1(payload)
    if header_digest not in (None, digest):
        raise ValueError("its payload does not match its digest")
    return {
        "record_id": fields["warc-record-id"],
        "record_type": record_type,
        "page_id": _parse_optional_int(fields.get("warc-page-id")),
        "url": fields["warc-target-uri"],
        "captured_at": datetime.fromisoformat(
            fields["warc-date"].replace("Z", "+00:00")
        ),
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": _parse_optional_int(fields.get("warc-refers-to-page-id")),
        "payload": payload,
    }


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into headers, keyed by lowercase name, and a body."""
    head, _, body = message.partition(_BLANK_LINE)
    pairs = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in pairs}, body


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Hadoop-style path to a PyArrow file system and path."""
    scheme, _, rest = path.partition(":")
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")
