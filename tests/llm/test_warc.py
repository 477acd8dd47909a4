"""Tests for WARC files and their derivatives. All records, valid and corrupt, are synthetic."""

import base64
import gzip
import hashlib
import json
import random
import tracemalloc
import zlib
from itertools import chain, repeat

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from shelfcast.llm import http_responses, jobs
from shelfcast.llm.http_responses import Response
from shelfcast.llm.warc import (
    Record,
    headers_to_dict,
    read_warc,
    split_records,
    write_warc,
)
from shelfcast.llm.warc_derivatives import (
    build_derivatives,
    derive_from_files,
    write_derivatives,
)
from tests.llm import corpus
from tests.llm.corpus import to_multiset
from tests.support import table

RECORD_SCHEMA = "file string, offset bigint, record binary"
PAGE = '<title>T</title><meta name="a" content="b"><nav><a href="/x?a&amp;b">Home</a></nav><p>Señal'
HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Note: 1\r\nX-Note: 2,\r\n 3\r\n\r\n"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(record_id, block, kind="response", **extra_headers):
    fields = {
        "Type": kind,
        "Record-ID": f"<urn:test:{record_id}>",
        "Date": "2024-05-06T07:08:09Z",
    }
    fields |= {
        "Target-URI": f"http://a.test/{record_id}",
        "Block-Digest": sha1(block),
        **extra_headers,
    }
    header = "".join(f"WARC-{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.0\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode() + block


def collect_derivatives(spark, *records):
    records_df = table(
        spark, [("a.warc", n, data) for n, data in enumerate(records)], RECORD_SCHEMA
    )
    return build_derivatives(corpus.with_conflicting_columns(records_df)).collect()


def test_derivatives_preserve_source_id_headers_and_digests(spark):
    payload = PAGE.encode()
    source = record(1, HTTP_HEADERS + payload, **{"Payload-Digest": sha1(payload)})
    rows = collect_derivatives(spark, record(0, b"GET /", "request"), source)
    metadata, conversion = (Record.parse(row.record) for row in rows)
    for row, derived in zip(rows, (metadata, conversion)):
        fields = headers_to_dict(derived.headers)
        assert row.refers_to == fields["warc-refers-to"] == "<urn:test:1>"
        assert row.block_digest == fields["warc-block-digest"] == sha1(derived.block)
        assert fields["warc-source-payload-digest"] == sha1(payload)
        assert fields["warc-source-block-digest"] == sha1(HTTP_HEADERS + payload)
        assert (fields["warc-date"], row.problem) == ("2024-05-06T07:08:09Z", None)
    assert [row.warc_type for row in rows] == ["metadata", "conversion"]
    assert conversion.block.decode() == "Home\nSeñal"
    metadata_json = json.loads(metadata.block)
    assert (
        metadata_json["conversion_record_id"] == rows[1].record_id != rows[0].record_id
    )
    assert metadata_json["container"] == {"file": "a.warc", "offset": 1}
    assert (
        list(map(tuple, metadata_json["warc_headers"])) == Record.parse(source).headers
    )
    assert metadata_json["http"]["headers"][1:] == [["X-Note", "1"], ["X-Note", "2, 3"]]
    assert metadata_json["html"] == {
        "title": "T",
        "metas": [{"name": "a", "content": "b"}],
        "links": [{"tag": "a", "url": "/x?a&b"}],
    }


@pytest.mark.parametrize(
    ("headers", "body", "text"),
    [
        (
            "Transfer-Encoding: chunked",
            b"2;x\r\nSe\r\n4\r\n\xc3\xb1al\r\n0\r\n\r\n",
            "Señal",
        ),
        ("Transfer-Encoding: chunked", b"joined already", "joined already"),
        ("Content-Encoding: gzip", gzip.compress(b"packed", mtime=0), "packed"),
        ("Content-Encoding: deflate", zlib.compress(b"bare")[2:-4], "bare"),
        ("Content-Type: text/plain; charset=ISO-8859-1", b"Se\xf1al \x80", "Señal €"),
        ("Content-Type: text/html; charset=hex", b"\xff", "\N{REPLACEMENT CHARACTER}"),
        ("X: y", b"<meta charset=koi8-r>\xc4\xc1", "<meta charset=koi8-r>да"),
        ("X: y", "wide".encode("utf-16"), "wide"),
        ("Content-Type: image/png", b"\x89PNG", None),
    ],
)
def test_decodes_transfer_encoding_content_encoding_and_charset(headers, body, text):
    header = f"HTTP/1.1 200 OK\r\n{headers}\r\nContent-Type: text/html\r\n\r\n"
    assert Response.parse(header.encode() + body).text()[0] == text


@pytest.mark.parametrize(("encoding", "codec"), [("br", "brotli"), ("zstd", "zstd")])
def test_decompresses_brotli_and_zstd_unless_corrupt_or_oversized(
    encoding, codec, monkeypatch
):
    def decode_body(body):
        header = f"HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\nContent-Encoding: {encoding}"
        return Response.parse(f"{header}\r\n\r\n".encode() + body).text()[0]

    text = "Señal " * 500_000
    compressed = pa.compress(text.encode(), codec, asbytes=True)
    assert decode_body(compressed) == text
    for corrupt_body in (compressed[:-2], b"\xff not compressed"):
        with pytest.raises(ValueError, match="cannot undo"):
            decode_body(corrupt_body)
    monkeypatch.setattr(http_responses, "_MAX_INFLATED_BYTES", 1 << 20)
    with pytest.raises(ValueError, match="cannot undo"):
        decode_body(compressed)


def test_reports_errors_without_dropping_records(spark):
    long_body = b"word " * 1_000_000
    gzip_headers = HTTP_HEADERS.replace(b"X-Note: 1", b"Content-Encoding: gzip")
    rows = collect_derivatives(
        spark,
        None,
        record(1, HTTP_HEADERS)[:-1],
        record(2, HTTP_HEADERS + b"a").replace(b"\r\n\r\na", b"\r\n\r\nb"),
        record(3, gzip_headers + b"not gzip"),
        record(4, b"no HTTP at all"),
        record(5, HTTP_HEADERS),
        record(5, HTTP_HEADERS),
        record(6, HTTP_HEADERS + long_body),
    )
    assert [(row.source_offset, row.warc_type, row.problem) for row in rows[:6]] == [
        (0, None, "no WARC header with a length"),
        (1, None, "the block does not have its declared length"),
        (2, "metadata", "wrong block digest"),
        (2, "conversion", "wrong block digest"),
        (3, "metadata", "cannot undo the content encoding gzip"),
        (4, "metadata", None),
    ]
    assert rows[7].record == rows[9].record
    assert [Record.parse(row.record).block for row in rows[7::2]] == [
        b"",
        b"",
        long_body.strip(),
    ]
    assert collect_derivatives(spark) == []


def split_into_chunks(content, size):
    return (content[start : start + size] for start in range(0, len(content), size))


@pytest.mark.parametrize("chunk_bytes", [1, 1000, 10**6])
@pytest.mark.parametrize("compress", [bytes, gzip.compress])
def test_split_records_recovers_after_corrupt_record(compress, chunk_bytes):
    first = record(1, b"\r\n\r\nWARC/1.0\r\ninside\xff\x00")
    last = record(3, bytes(100_000))
    parts = [
        compress(data + b"\r\n\r\n") for data in (first, record(2, b"x" * 50), last)
    ]
    parts[1] = parts[1][:-20] + b"\n"
    records = list(split_records(split_into_chunks(b"".join(parts), chunk_bytes)))
    assert [offset for offset, _ in records] == [
        0,
        len(parts[0]),
        len(parts[0] + parts[1]),
    ]
    assert (records[0][1], records[2][1]) == (first, last)
    with pytest.raises(ValueError, match="length"):
        Record.parse(records[1][1])


def gzip_as_single_member(chunks):
    compressor = zlib.compressobj(1, wbits=31)
    yield from map(compressor.compress, chunks)
    yield compressor.flush()


@pytest.mark.parametrize("packing", ["plain", "per record", "as a whole"])
def test_peak_memory_scales_with_record_size_not_file_size(packing):
    source = record(1, random.Random(1).randbytes(4000) * 25)
    encoded = (gzip.compress if packing == "per record" else bytes)(
        source + b"\r\n\r\n"
    )
    chunks = repeat(encoded, 1500)
    tracemalloc.start()
    try:
        records = split_records(
            gzip_as_single_member(chunks) if packing == "as a whole" else chunks
        )
        assert [data == source for _, data in records] == [True] * 1500
        assert tracemalloc.get_traced_memory()[1] < 1500 * len(source) / 5
    finally:
        tracemalloc.stop()


def test_long_corrupt_span_with_oversized_content_length_loses_no_data():
    bad_header = b"WARC/1.0\r\nContent-Length: 99999999999\r\n\r\n"
    last = record(1, b"whole")
    corrupt_chunks = [bad_header, *repeat(b"noise\n" * 100_000, 30)]
    *fragments, (offset, recovered) = split_records(chain(corrupt_chunks, [last]))
    assert b"".join(data for _, data in fragments) == b"".join(corrupt_chunks)
    assert (len(fragments) > 1, offset, recovered) == (
        True,
        sum(map(len, corrupt_chunks)),
        last,
    )
    assert list(split_records([])) == list(split_records([b""])) == []


def test_streamed_read_matches_whole_file_read(spark, tmp_path):
    sources = [
        record(n, HTTP_HEADERS + b"page " * 40 * n) + b"\r\n\r\n" for n in range(6)
    ]
    (tmp_path / "100% a.warc").write_bytes(b"".join(sources))
    (tmp_path / "ñ.warc.gz").write_bytes(b"".join(map(gzip.compress, sources)))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(sources)))
    (tmp_path / "empty.warc").touch()
    expected = to_multiset(read_warc(spark, str(tmp_path)))
    assert sum(expected.values()) == 3 * len(sources)
    for limit in (0, (tmp_path / "ñ.warc.gz").stat().st_size):
        assert (
            to_multiset(read_warc(spark, str(tmp_path), whole_file_bytes=limit))
            == expected
        )


def test_index_locates_every_written_record(spark, tmp_path):
    sources = [
        None,
        *(record(n % 8, HTTP_HEADERS + b"<p>page %d" % (n % 8)) for n in range(9)),
    ]
    records_df = table(
        spark, [("a.warc", n, data) for n, data in enumerate(sources)], RECORD_SCHEMA
    )
    derived_df = build_derivatives(records_df.coalesce(2))
    write_derivatives(derived_df, str(tmp_path), file_bytes=1000)

    def read_record(entry):
        member = (tmp_path / entry.file).read_bytes()[entry.offset :][: entry.length]
        return gzip.decompress(member).removesuffix(b"\r\n\r\n")

    index = spark.read.parquet(f"{tmp_path}/index").collect()
    actual = [
        (entry.source_offset, entry.file and read_record(entry)) for entry in index
    ]
    assert to_multiset(actual) == to_multiset(
        derived_df.select("source_offset", "record")
    )
    files = {tmp_path / entry.file for entry in index if entry.file}
    assert files == set(tmp_path.glob("*/*.warc.w?t.gz")) and len(files) > 4
    with pytest.raises(AnalysisException, match="already exists"):
        write_derivatives(derived_df, str(tmp_path))
    write_derivatives(derived_df.limit(0), f"{tmp_path}/none")
    assert spark.read.parquet(f"{tmp_path}/none/index").isEmpty()


def test_warc_round_trip_preserves_arbitrary_bytes(spark, tmp_path):
    records = [(record(n, bytes(range(256)) * n + b"\r\n"),) for n in range(30)]
    df = table(spark, [*records, (None,)], "record binary")
    write_warc(df, f"{tmp_path}/a", records_per_file=3)
    assert to_multiset(
        read_warc(spark, f"{tmp_path}/a").select("record")
    ) == to_multiset(records)


def test_warc_derivatives_job_end_to_end(spark, tmp_path):
    (tmp_path / "in").mkdir()
    sources = [
        record(n, HTTP_HEADERS + b"<p>page %d" % n) + b"\r\n\r\n" for n in range(4)
    ]
    (tmp_path / "in" / "a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, sources[:2]))
    )
    (tmp_path / "in" / "b.warc").write_bytes(b"".join(sources[2:]))
    index_df = jobs.warc_derivatives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert to_multiset(index_df.select("warc_type")) == {
        ("metadata",): 4,
        ("conversion",): 4,
    }
    rows = read_warc(spark, f"{tmp_path}/out/derivatives/conversion").collect()
    parsed = [Record.parse(row.record) for row in rows]
    texts = {
        headers_to_dict(derived.headers)["warc-refers-to"]: derived.block
        for derived in parsed
    }
    assert texts == {f"<urn:test:{n}>": b"page %d" % n for n in range(4)}


def test_derive_from_files_matches_separate_read_and_build(spark, tmp_path):
    sources = [record(n, HTTP_HEADERS + PAGE.encode()) + b"\r\n\r\n" for n in range(3)]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, sources)))
    (tmp_path / "b.warc").write_bytes(b"no record\n" + sources[0] + sources[1][:-20])
    (tmp_path / "empty.warc").write_bytes(b"")
    derived_df = derive_from_files(spark, str(tmp_path))
    assert to_multiset(derived_df) == to_multiset(
        build_derivatives(read_warc(spark, str(tmp_path)))
    )
    assert to_multiset(derived_df.select("warc_type")) == {
        ("metadata",): 4,
        ("conversion",): 4,
        (None,): 2,
    }
