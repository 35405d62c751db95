"""WARC read and write tests, using synthetic archives, some deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.warc import (
    BATCH_BYTES,
    frame_record,
    iter_gzip_members,
    list_archives,
    parse_record,
    read_archives,
    resolve_revisits,
    write_archives,
)
from shelfcast.session import create_small_df
from tests.llm.corpora import (
    LONG_TEXT,
    PAGES_SCHEMA,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def foreign_record(payload=b"<p>hello</p>", record_type="response", extra=""):
    """Build a record in the style of third-party crawlers: WARC 1.0, a folded header and a Base32 SHA-1 digest."""
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI:\r\n  http://a.example/\r\n{extra}"
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}\r\n"
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip(spark, tmp_path):
    duplicate_html = "é" * 50
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    rows = [
        (1, None, None),
        (2, "http://a.example/x y\r\nWARC-Type: revisit", ""),
        *[(page_id, "http://b.example/", "x" * 99) for page_id in (3, 4)],
        *[
            (page_id, "http://c.example/é", duplicate_html)
            for page_id in (None, 5, 5, 6, 6, *range(100, 400))
        ],
        (7, "http://d.example/", warc_like_html),
        (-(2**63), "http://e.example/", LONG_TEXT),
    ]
    archive_dir = f"{tmp_path}/my archives"
    manifest = write_archives(
        with_conflicting_columns(create_small_df(spark, rows, PAGES_SCHEMA)),
        f"file://{archive_dir}",
        archive_bytes=8000,
    )
    assert manifest.count() > 8 and sum(
        row.n_records for row in manifest.collect()
    ) == len(rows)
    Path(archive_dir, "left-by-a-lost-task.warc.gz").write_bytes(
        gzip.compress(foreign_record())
    )
    records = read_archives(list_archives(spark, archive_dir))
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        is_revisit = html == duplicate_html and page_id not in (None, 5)
        type_and_ref = ("revisit", 5) if is_revisit else ("response", None)
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_ref,
                None,
            )
        )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )
    assert sorted(
        collect_sorted_tuples(resolve_revisits(records), *columns), key=str
    ) == sorted(expected, key=str)
    pages_by_id = {
        row.page_id: (row.url, row.payload.decode()) for row in records.collect()
    }
    assert (
        pages_by_id[1] == ("about:blank", "")
        and pages_by_id[2][0] == "http://a.example/x%20y%0D%0AWARC-Type:%20revisit"
    )
    assert [pages_by_id[page_id][1] for page_id in (5, 6, 7, -(2**63))] == [
        duplicate_html,
        "",
        warc_like_html,
        LONG_TEXT,
    ]


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    pages = create_small_df(
        spark,
        [(n, "http://a.example/", random_text(n, 30)) for n in range(5)],
        PAGES_SCHEMA,
    ).coalesce(1)
    locations = collect_sorted_tuples(
        read_archives(write_archives(pages, f"{tmp_path}/out")), "offset", "path"
    )
    content = Path(locations[0][1]).read_bytes()
    offsets = [offset for offset, _ in locations]
    members = [
        gzip.decompress(content[start:end])
        for start, end in zip(offsets, [*offsets[1:], None])
    ]
    assert len(members) == 5 and all(
        member.rfind(b"WARC/1.1\r\n") == 0 for member in members
    )


@given(st.lists(st.sampled_from([0, 1, 16_361, 40_000]), max_size=5))
def test_reads_gzip_members_across_chunk_boundaries(sizes):
    contents = [random.Random(size).randbytes(size) for size in sizes]
    assert [
        member
        for _, member in iter_gzip_members(
            io.BytesIO(b"".join(map(gzip.compress, contents)))
        )
    ] == contents


@pytest.mark.parametrize(
    ("wrap", "fault"),
    [(foreign_record, "Content-Length"), (bytes, "not a WARC record")],
)
def test_member_larger_than_its_record_is_not_fully_buffered(wrap, fault):
    oversized = gzip.compress(wrap(LONG_TEXT.encode()) * 20, 1)
    stream = io.BytesIO(oversized + gzip.compress(foreign_record()))
    (_, buffered), (offset, next_member) = iter_gzip_members(stream, frame_record)
    assert len(buffered) < 2 * BATCH_BYTES < 20 * len(LONG_TEXT)
    assert offset == len(oversized) and next_member == foreign_record()
    with pytest.raises(ValueError, match=fault):
        parse_record(buffered)


def test_large_record_with_large_header_is_not_truncated():
    record = foreign_record(
        LONG_TEXT.encode() * 12, extra=f"Remark: {LONG_TEXT * 6}\r\n"
    )
    assert [*iter_gzip_members(io.BytesIO(gzip.compress(record, 1)), frame_record)] == [
        (0, record)
    ]


@pytest.mark.parametrize(
    ("member", "fault"),
    [
        (b"plain text", "not a WARC record"),
        (foreign_record()[:-6], "Content-Length"),
        (foreign_record() * 2, "Content-Length"),
        (foreign_record().replace(b"hello", b"jello"), "payload does not match"),
        (
            foreign_record(extra="WARC-Block-Digest: sha256:00\r\n"),
            "block does not match",
        ),
    ],
)
def test_invalid_records_are_rejected(member, fault):
    with pytest.raises(ValueError, match=fault):
        parse_record(member)


def test_reader_recovers_after_corrupt_members(spark, tmp_path):
    valid = [
        gzip.compress(foreign_record(random_text(seed, 9000).encode()))
        for seed in range(3)
    ]
    corrupted = valid[0][:500] + bytes([valid[0][500] ^ 1]) + valid[0][501:]
    orphan = gzip.compress(
        foreign_record(b"", "revisit", "WARC-Refers-To: <urn:uuid:0>\r\n")
    )
    (tmp_path / "a.warc.gz").write_bytes(
        valid[0] + corrupted + valid[1] + b"junk" + valid[2] + orphan + valid[0][:-9]
    )
    paths = list_archives(spark, str(tmp_path))
    records = resolve_revisits(
        read_archives(
            paths.union(paths).union(create_small_df(spark, [(None,)], "path string"))
        )
    )
    gzip_error = "the gzip member is damaged"
    revisit_error = "the revisited record is missing"
    errors = [error for _, error in collect_sorted_tuples(records, "offset", "error")]
    assert errors == [
        None,
        gzip_error,
        None,
        gzip_error,
        None,
        revisit_error,
        gzip_error,
    ]


def test_empty_table(spark, tmp_path):
    archives = write_archives(
        create_small_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/out"
    )
    assert resolve_revisits(read_archives(archives)).collect() == []
