"""Derive a metadata record (WAT) and a plain-text conversion record (WET) from each WARC response record."""

import json
import posixpath
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglode.llm.common.batches import split_batches
from loglode.llm.warc.archives import BATCH_BYTES, read_archives, write_archives
from loglode.llm.warc.payloads import Page, parse_page, split_response
from loglode.llm.warc.records import (
    RECORD_SCHEMA,
    HeaderFields,
    Record,
    to_record_batch,
    verify_digest,
    make_record_id,
    with_main_fields,
)

# Guards against decompression bombs: a task holds one decompressed payload and its text in memory at a time.
MAX_PAYLOAD_BYTES = 64 << 20


def build_derivatives(
    files: DataFrame, output_dir: str, max_payload_bytes: int | None = MAX_PAYLOAD_BYTES
) -> DataFrame:
    """Write the archives' ``*.warc.wat.gz`` and ``*.warc.wet.gz`` files to a new directory and return the file list."""
    file_suffix = F.when(F.col("warc_type") == "metadata", "warc.wat").otherwise(
        "warc.wet"
    )
    return write_archives(
        derive_records(read_archives(files), max_payload_bytes), output_dir, file_suffix
    )


def derive_records(
    records: DataFrame, max_payload_bytes: int | None = MAX_PAYLOAD_BYTES
) -> DataFrame:
    """Derive WAT and WET records from the responses returned by ``read_archives``, without a shuffle.

    Both record types reference their response in ``WARC-Refers-To`` and keep its URI, date and digests. The metadata is
    JSON: all WARC and HTTP headers, digest verification results, the title, meta tags and links, and the conversion ID.

    Every response gets a metadata record, even if corrupt, as does any corrupt record of unknown type. A response gets
    a conversion record if its payload is text, even empty text; otherwise the metadata gives the reason for skipping it.
    Compressed payloads that expand beyond ``max_payload_bytes`` are also skipped, unless the limit is None. Fields
    missing from the response are omitted, a null block is treated as empty, and duplicate responses produce duplicate
    records. Extra columns are ignored, and empty input produces no records.
    """

    def derive_row(
        header: str | None,
        block: bytes | None,
        file: str | None,
        record_number: int,
        damage: str | None,
    ) -> list[Record]:
        container = {
            "Filename": posixpath.basename(file or ""),
            "Record-Number": record_number,
            "Damage": damage,
        }
        return _derive_from_response(
            HeaderFields(header or ""), block or b"", container, max_payload_bytes
        )

    def derive_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "block", BATCH_BYTES):
            yield to_record_batch(
                chain.from_iterable(map(derive_row, *batch.to_pydict().values()))
            )

    candidates = records.where(
        "warc_type = 'response' OR warc_type IS NULL AND damage IS NOT NULL"
    )
    responses = candidates.select("header", "block", "file", "record_number", "damage")
    return with_main_fields(responses.mapInArrow(derive_batches, RECORD_SCHEMA))


def _derive_from_response(
    warc_headers: HeaderFields,
    block: bytes,
    container: dict,
    max_payload_bytes: int | None,
) -> list[Record]:
    http_headers, body = split_response(block)
    conversion_fields = _build_derived_fields(
        warc_headers, container, "conversion", "text/plain; charset=utf-8"
    )
    try:
        if container["Damage"] and not block:
            raise ValueError("unreadable")
        page = parse_page(http_headers, body, max_payload_bytes)
        conversion_status = {"Record-ID": conversion_fields["WARC-Record-ID"]}
    except ValueError as error:
        page, conversion_status = None, {"Skipped": str(error)}
    payload_metadata = {
        "Actual-Content-Length": len(block),
        "Block-Digest-Holds": verify_digest(
            warc_headers.get("warc-block-digest"), block
        ),
        "Payload-Digest-Holds": verify_digest(
            warc_headers.get("warc-payload-digest"), body
        ),
        "HTTP-Response-Metadata": _response_metadata(http_headers, body, page),
    }
    envelope = {
        "Format": warc_headers.first_line,
        "WARC-Header-Metadata": warc_headers.as_dict(),
        "Payload-Metadata": payload_metadata,
    }
    metadata_json = json.dumps(
        {"Container": container, "Envelope": envelope, "Conversion": conversion_status},
        separators=(",", ":"),
    )
    metadata = Record.new(
        _build_derived_fields(warc_headers, container, "metadata", "application/json"),
        metadata_json.encode(),
    )
    return (
        [metadata, Record.new(conversion_fields, page.text.encode(errors="replace"))]
        if page
        else [metadata]
    )


def _build_derived_fields(
    warc_headers: HeaderFields, container: dict, warc_type: str, content_type: str
) -> dict[str, str | None]:
    id_parts = [
        warc_headers.get("warc-record-id"),
        warc_headers.get("warc-block-digest"),
    ]
    return {
        "WARC-Type": warc_type,
        "WARC-Record-ID": make_record_id(
            *(id_parts if any(id_parts) else container.values()), warc_type
        ),
        "WARC-Refers-To": warc_headers.get("warc-record-id"),
        "WARC-Date": warc_headers.get("warc-date"),
        "WARC-Target-URI": warc_headers.get("warc-target-uri"),
        "Source-Block-Digest": warc_headers.get("warc-block-digest"),
        "Source-Payload-Digest": warc_headers.get("warc-payload-digest"),
        "Content-Type": content_type,
    }


def _response_metadata(
    http_headers: HeaderFields, body: bytes, page: Page | None
) -> dict:
    return {
        "Response-Message": dict(
            zip(("Version", "Status", "Reason"), http_headers.first_line.split(None, 2))
        ),
        "Headers": http_headers.as_dict(),
        "Entity-Length": len(body),
        "HTML-Metadata": page
        and {"Head": {"Title": page.title, "Metas": page.metas}, "Links": page.links},
    }
