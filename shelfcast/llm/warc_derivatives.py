"""Derive metadata (WAT) and plain-text (WET) records from WARC response records.

Each derived record references its source response in ``WARC-Refers-To``, which provides lineage
from a training document back to the crawled bytes. No shuffle is required.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.html_parsing import Page
from shelfcast.llm.http_responses import Response
from shelfcast.llm.tasks import (
    BATCH_BYTES,
    Batches,
    Columns,
    as_list,
    map_batches,
    split_batches_by_bytes,
)
from shelfcast.llm.warc import (
    GzipWriter,
    Record,
    headers_to_dict,
    digest,
    digest_matches,
    map_warc,
)
from shelfcast.sources.filesystem import Location

# Maps each HTML tag to the attribute that holds its link URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "form": "action",
}

_MEDIA_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_SUFFIXES = {"metadata": ".warc.wat.gz", "conversion": ".warc.wet.gz"}


class _DerivedRow(NamedTuple):
    source_file: str | None
    source_offset: int | None
    problem: str | None
    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    source_payload_digest: str | None = None
    block_digest: str | None = None
    record: bytes | None = None


_BASE_SCHEMA = (
    "source_file string, source_offset bigint, problem string, warc_type string, record_id string, "
    "refers_to string, target_uri string, source_payload_digest string, block_digest string"
)
_DERIVED_SCHEMA = f"{_BASE_SCHEMA}, record binary"
_INDEX_SCHEMA = f"{_BASE_SCHEMA}, file string, offset bigint, length bigint"


def build_derivatives(records_df: DataFrame) -> DataFrame:
    """Derive WARC records from the ``file``, ``offset`` and ``record`` columns of ``read_warc``.

    Every response produces a ``metadata`` record. Its JSON contains all WARC and HTTP headers in
    their original order, the declared and computed digests, the source file and offset, the page's
    title, meta tags and links, and the ID of the ``conversion`` record. HTML and plain-text
    responses, even empty ones, produce a ``conversion`` record containing all visible text.
    Non-response records are skipped.

    Each output row contains the serialized ``record`` and its main headers. ``problem`` reports
    digest mismatches and unreadable payloads. Malformed or null input produces a row with
    ``problem`` set and a null ``record``. Record IDs depend only on the response, so reruns are
    deterministic and duplicate responses produce duplicate rows. Other input columns are ignored.
    """
    content = F.coalesce(F.col("record"), F.lit(b""))
    location_cols = F.col("file").cast("string"), F.col("offset").cast("long")
    return map_batches(
        records_df.select(content.alias("record"), *location_cols),
        _derive_batches,
        _DERIVED_SCHEMA,
    )


def derive_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the same rows as :func:`build_derivatives` for the WARC files at ``path``.

    Each response is converted in the task that reads it, avoiding a round trip through the JVM.
    """
    return map_warc(spark, path, _derive_rows, _DERIVED_SCHEMA)


def write_derivatives(
    derived_df: DataFrame, output_dir: str, *, file_bytes: int = 64 << 20
) -> None:
    """Write gzipped WARC files to ``metadata`` and ``conversion``, plus an ``index``, in one pass.

    The Parquet index replaces each record with its ``file`` (relative to ``output_dir``) and the
    ``offset`` and ``length`` of its gzip member; these are null for rows without a record. The
    index is committed after all WARC files, and the write fails if an index already exists. A
    retried task rewrites its files under the same names.
    """
    write_fn = partial(
        _write_batches, Location(derived_df.sparkSession, output_dir).uri(), file_bytes
    )
    map_batches(
        derived_df.select(*_DerivedRow._fields), write_fn, _INDEX_SCHEMA
    ).write.parquet(f"{output_dir}/index")


def _write_batches(uri: str, file_bytes: int, batches: Batches) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    writers = {
        warc_type: GzipWriter(
            uri, f"{warc_type}/part-{partition_id:06d}", suffix, file_bytes
        )
        for warc_type, suffix in _SUFFIXES.items()
    }
    for batch in filter(len, batches):
        records = zip(as_list(batch["warc_type"]), as_list(batch["record"]))
        locations = [
            writers[warc_type].add(record) if record else [None] * 3
            for warc_type, record in records
        ]
        yield [*batch.drop_columns("record").columns, *zip(*locations)]
    for writer in writers.values():
        writer.finish_file()


def _derive_batches(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches_by_bytes(batches, BATCH_BYTES):
        sources = zip(
            as_list(batch["file"]),
            batch["offset"].to_pylist(),
            as_list(batch["record"]),
        )
        if rows := [row for source in sources for row in _derive_rows(*source)]:
            yield list(zip(*rows))


def _derive_rows(
    file: str | None, offset: int | None, data: bytes
) -> Iterator[_DerivedRow]:
    try:
        source = Record.parse(data)
    except ValueError as error:
        yield _DerivedRow(file, offset, str(error))
        return
    source_headers = headers_to_dict(source.headers)
    if source_headers.get("warc-type", "").lower() != "response":
        return

    response = Response.parse(source.block)
    digests = _check_digests(source_headers, source.block, response)
    errors = [
        f"wrong {part} digest"
        for part, check in digests.items()
        if check["matches"] is False
    ]
    try:
        text, html_metadata = _extract_text_and_metadata(response)
    except ValueError as error:
        text, html_metadata = None, None
        errors.append(str(error))

    source_id = source_headers.get("warc-record-id")
    uri = source_headers.get("warc-target-uri")
    id_seed = f"{source_id} {uri} {digests['block']['computed']}"
    record_ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, warc_type + id_seed).urn}>"
        for warc_type in _MEDIA_TYPES
    }
    http_metadata = response and {
        name: getattr(response, name) for name in ("version", "status", "headers")
    }
    metadata = {
        "container": {"file": file, "offset": offset},
        "warc_headers": source.headers,
        "digests": digests,
        "http": http_metadata,
        "html": html_metadata,
        "conversion_record_id": None if text is None else record_ids["conversion"],
    }
    blocks = {"metadata": json.dumps(metadata, ensure_ascii=False), "conversion": text}
    source_digests = {
        part: check["declared"] or check["computed"] for part, check in digests.items()
    }
    for warc_type, block in blocks.items():
        if block is None:
            continue
        encoded = block.encode()
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_ids[warc_type],
            "WARC-Refers-To": source_id,
            "WARC-Target-URI": uri,
            "WARC-Source-Payload-Digest": source_digests["payload"],
            "WARC-Block-Digest": digest(encoded),
        }
        extra_headers = {
            "WARC-Source-Block-Digest": source_digests["block"],
            "WARC-Date": source_headers.get("warc-date"),
            "WARC-Truncated": (
                source_headers.get("warc-truncated")
                if warc_type == "conversion"
                else None
            ),
            "Content-Type": _MEDIA_TYPES[warc_type],
        }
        record = Record(
            [header for header in (headers | extra_headers).items() if header[1]],
            encoded,
        )
        yield _DerivedRow(
            file,
            offset,
            "; ".join(errors) or None,
            *headers.values(),
            record.to_bytes(),
        )


def _check_digests(
    headers: dict[str, str], block: bytes, response: Response | None
) -> dict:
    """Verify digests. Crawlers hash the payload with or without chunk framing, so accept both."""
    payloads = [response.payload, response.body] if response else [block]
    results = {}
    for part, candidates in (("block", [block]), ("payload", payloads)):
        declared = headers.get(f"warc-{part}-digest")
        matches = digest_matches(declared, candidates[0]) or digest_matches(
            declared, candidates[-1]
        )
        results[part] = {
            "declared": declared,
            "computed": digest(candidates[0]),
            "matches": matches,
        }
    return results


def _extract_text_and_metadata(
    response: Response | None,
) -> tuple[str | None, dict | None]:
    """Return the plain text of a response and, for HTML, its page metadata."""
    text, is_html = response.text() if response else (None, False)
    if not is_html:
        return text, None
    page = Page(text)
    links = [
        {"tag": element.name, "url": element.attributes[_LINK_ATTRIBUTES[element.name]]}
        for element in page.elements
        if _LINK_ATTRIBUTES.get(element.name) in element.attributes
    ]
    meta_tags = [
        element.attributes for element in page.elements if element.name == "meta"
    ]
    html_metadata = {"title": page.title, "metas": meta_tags, "links": links}
    return page.text(), html_metadata
