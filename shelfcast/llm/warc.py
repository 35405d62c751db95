"""Read and write WARC 1.1 archives with one gzip member per record.

Each task streams one archive at a time and buffers at most one chunk of it plus one record.
Records are framed by their Content-Length, and their block and payload digests are verified. Tasks open
archives through PyArrow, which supports mounted file systems, HDFS, S3 and GCS.
"""

import base64
import hashlib
import io
import itertools
import re
import uuid
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from datetime import UTC, datetime
from functools import partial
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, sha2, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import chunk_batches
from shelfcast.llm.rows import broadcast_if_small, salted_left_join, text_or_empty
from shelfcast.session import checkpointed
from shelfcast.sources.files import FileSystemClient
from shelfcast.sources.sinks import write_parquet

GZIP_WBITS = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b\x08"
CHUNK_BYTES = 2**14
BATCH_BYTES = 2**22
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

MANIFEST_SCHEMA = "path string, n_records bigint, n_bytes bigint"
RECORDS_SCHEMA = (
    "path string, offset bigint, record_type string, record_id string, refers_to_record string, url string,"
    " page_id bigint, payload binary, payload_bytes bigint, payload_digest string, stated_digest string, error string"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row to a new folder and return the manifest (`path, n_records, n_bytes`).

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the smallest `page_id` gets a response record and the others get revisit records. Duplicate rows
    produce identical records, and a page without an ID is always a response. A null URL is written as `about:blank`.

    Spark commits the manifest to `_manifest` in the folder. It excludes orphaned files left by failed tasks.
    """
    folder = FileSystemClient(pages.sparkSession).absolute(folder)
    payload = text_or_empty("html").cast("binary")
    page_id = col("page_id").cast("bigint")
    hashed_pages = pages.select(
        page_id, "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    dedup_candidates = hashed_pages.where(
        isnotnull("page_id") & (F.length("payload") >= min_revisit_bytes)
    )
    digests = checkpointed(dedup_candidates.select("page_id", "digest"))
    digest_groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), count("*").alias("n_rows")
    )
    duplicate_groups = checkpointed(digest_groups.where("n_rows > 1"))
    with_originals = salted_left_join(
        digests, duplicate_groups.drop("n_rows"), "digest", duplicate_groups
    )
    revisits = checkpointed(with_originals.where("original < page_id").distinct())
    timestamp = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = hashed_pages.join(
        broadcast_if_small(revisits), ["page_id", "digest"], "left"
    )
    manifest = records.mapInArrow(
        partial(_write_batches, folder, archive_bytes, timestamp), MANIFEST_SCHEMA
    )
    return write_parquet(manifest, f"{folder}/_manifest")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` of each archive in the folder's manifest, or of every `*.warc.gz` if there is no manifest."""
    if FileSystemClient(spark).exists(f"{folder}/_manifest"):
        return (
            spark.read.schema(MANIFEST_SCHEMA)
            .parquet(f"{folder}/_manifest/*.parquet")
            .select("path")
        )
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    ).select("path")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the archives in the `path` column into one `RECORDS_SCHEMA` row per record.

    `offset` is the start of the record's gzip member. The payload is the block without its HTTP header, and
    `payload_digest` is the SHA-256 of the payload as read. A corrupt record yields a row with `error` set and no
    content, and reading resumes at the next member. Null and duplicate paths are dropped.
    """
    paths = archives.select("path").dropna().distinct()
    schema = StructType.fromDDL(RECORDS_SCHEMA)
    return paths.repartition(max(paths.count(), 1)).mapInArrow(
        partial(_read_batches, to_arrow_schema(schema)), schema
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop payloads and enrich each revisit with the size, digest and `page_id` (`refers_to`) of its response.

    A revisit gets an `error` if no response matches the record ID and digest it references.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    join_key = struct(
        when(is_revisit, col("refers_to_record")).otherwise(col("record_id")),
        "stated_digest",
    )
    metadata = checkpointed(records.drop("payload").withColumn("target", join_key))
    response_fields = F.min(
        struct(col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    ).alias("facts")
    responses = (
        metadata.where("record_type = 'response'")
        .groupBy("target")
        .agg(response_fields)
        .select("target", "facts.*")
    )
    revisits = metadata.where(is_revisit).drop("payload_bytes", "payload_digest")
    key_counts = revisits.groupBy("target").agg(count("*").alias("n_rows"))
    return (
        salted_left_join(revisits, responses, "target", key_counts)
        .withColumn(
            "error", when(isnull("payload_digest"), "the revisited record is missing")
        )
        .unionByName(metadata.where(~is_revisit), allowMissingColumns=True)
        .drop("target")
    )


def iter_gzip_members(
    stream: BinaryIO, combine_chunks: Callable[[Iterator[bytes]], bytes] = b"".join
) -> Iterator[tuple[int, bytes | None]]:
    """Yield (offset, content) for each gzip member, applying `combine_chunks` to its decompressed chunks.

    Each contiguous corrupt region yields a single (offset, None).
    """
    offset, chunk, in_corrupt_region = 0, b"", False
    while chunk := chunk or stream.read(CHUNK_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        parts = _inflate_member(decompressor, chunk, stream)
        content = combine_chunks(parts)
        # Drain the iterator: the end of a member is only known once it is fully decompressed.
        deque(parts, maxlen=0)
        if decompressor.eof:
            yield offset, content
            chunk = decompressor.unused_data
            in_corrupt_region = False
        else:
            if not in_corrupt_region:
                yield offset, None
            chunk = _read_from_next_magic(stream, offset + 1)
            in_corrupt_region = True
        offset = stream.tell() - len(chunk)


def frame_record(parts: Iterator[bytes]) -> bytes:
    """Concatenate a member's chunks, stopping once they exceed both `BATCH_BYTES` and the declared record size.

    This bounds memory use when, for example, a whole archive was compressed as a single gzip member.
    """
    buffer, limit = bytearray(), BATCH_BYTES
    for part in parts:
        buffer += part
        if len(buffer) > limit and len(buffer) > (limit := _get_declared_size(buffer)):
            break
    return bytes(buffer)


def parse_record(member: bytes) -> dict[str, Any]:
    """Parse the single record in a member. Raises ValueError on invalid framing or a digest mismatch."""
    header, _, body = member.partition(BLANK_LINE)
    if not (fields := _parse_header_fields(header)):
        raise ValueError("not a WARC record")
    length = int(fields["content-length"])
    if body[length:] != BLANK_LINE:
        raise ValueError("the record does not end where its Content-Length says")
    block = body[:length]
    record_type = fields.get("warc-type")
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    _verify_digest("block", block, fields.get("warc-block-digest"))
    if record_type != "revisit":
        _verify_digest("payload", payload, fields.get("warc-payload-digest"))
    page_id = fields.get("page-id", "")
    return {
        "record_type": record_type,
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "page_id": (
            int(page_id)
            if re.fullmatch(r"-?\d{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
            else None
        ),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
        "stated_digest": fields.get("warc-payload-digest"),
    }


def format_record(page: dict[str, Any], stamp: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record if its `original` is set."""

    def make_record_id(page_id: int | None) -> str:
        name = f"urn:page:{page_id}:{page['digest']}"
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"

    is_revisit = page["original"] is not None
    url = page["url"] or "about:blank"
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    block = http_header.encode() + BLANK_LINE + (b"" if is_revisit else page["payload"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": stamp,
        "WARC-Target-URI": re.sub(
            r"[\s\x00-\x1F\x7F]", lambda match: quote(match[0]), url
        ),
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["original"]) if is_revisit else None,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def _inflate_member(
    decompressor: Any, chunk: bytes, stream: BinaryIO
) -> Iterator[bytes]:
    """Yield decompressed chunks of the member starting at `chunk`. If it is corrupt, `decompressor.eof` stays False."""
    with suppress(zlib.error):
        yield decompressor.decompress(chunk)
        while not decompressor.eof and (chunk := stream.read(CHUNK_BYTES)):
            yield decompressor.decompress(chunk)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """The fields by lower-case name; none unless this is a WARC header with a Content-Length."""
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    has_length = re.fullmatch(r"[0-9]{1,40}", fields.get("content-length", ""))
    return fields if version.startswith("WARC/") and has_length else {}


def _get_declared_size(prefix: bytes) -> int:
    """Return the declared size in bytes of the record that starts with `prefix`.

    Returns 0 if it is not a WARC record, or twice the prefix length if the header is still incomplete.
    """
    header_bytes = prefix.find(BLANK_LINE)
    if header_bytes < 0:
        return 2 * len(prefix) if prefix.startswith(b"WARC/") else 0
    fields = _parse_header_fields(prefix[:header_bytes])
    return (
        header_bytes + int(fields["content-length"]) + 2 * len(BLANK_LINE)
        if fields
        else 0
    )


def _verify_digest(section: str, content: bytes, expected_digest: str | None) -> None:
    """Verify `content` against a hex or Base32 digest. Missing digests and unsupported algorithms are skipped."""
    algorithm, _, value = (
        (expected_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm in DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if value != digest.hex() and value.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise ValueError(f"the {section} does not match its digest")


def _read_from_next_magic(stream: BinaryIO, position: int) -> bytes:
    """Scan from `position` to the next gzip magic number and return the bytes buffered from there, or b"" at EOF."""
    stream.seek(position)
    buffer = b""
    while GZIP_MAGIC not in buffer:
        if not (chunk := stream.read(CHUNK_BYTES)):
            return b""
        buffer = buffer[1 - len(GZIP_MAGIC) :] + chunk
    return buffer[buffer.index(GZIP_MAGIC) :]


def _locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", path))
    )


def _write_batches(
    folder: str, archive_bytes: int, stamp: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, fs_path = _locate(folder)
    pages = (
        page
        for chunk in chunk_batches(batches, "payload")
        for page in chunk.to_pylist()
    )
    for first_page in pages:
        fs.create_dir(fs_path)
        filename = f"{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        n_bytes = 0
        with fs.open_output_stream(
            f"{fs_path}/{filename}", compression=None, buffer_size=BATCH_BYTES
        ) as archive:
            for page in itertools.chain([first_page], pages):
                n_bytes += archive.write(
                    zlib.compress(format_record(page, stamp), wbits=GZIP_WBITS)
                )
                n_records += 1
                if n_bytes >= archive_bytes:
                    break
        yield pa.record_batch(
            {
                "path": [f"{folder}/{filename}"],
                "n_records": [n_records],
                "n_bytes": [n_bytes],
            }
        )


def _read_records(path: str) -> Iterator[dict[str, Any]]:
    fs, fs_path = _locate(path)
    with io.BufferedReader(fs.open_input_file(fs_path), BATCH_BYTES) as archive:
        for offset, member in iter_gzip_members(archive, frame_record):
            try:
                record = (
                    {"error": "the gzip member is damaged"}
                    if member is None
                    else parse_record(member)
                )
            except ValueError as exc:
                record = {"error": str(exc)}
            yield {"path": path, "offset": offset, **record}


def _read_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for record in _read_records(path):
            buffer.append(record)
            n_bytes += len(path) + record.get("payload_bytes", 0)
            if n_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
