"""WARC file source and sink. Files are streamed, so only one record at a time has to fit in memory."""

import io
import posixpath
import re
import zlib
from collections.abc import Generator, Iterable, Iterator
from contextlib import ExitStack
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.llm.common.batches import split_batches
from loglode.llm.common.task_files import create_file, resolve_new_folder, open_file
from loglode.llm.warc.gzip_members import GZIP_MAGIC, GzipMemberReader, compress_member
from loglode.llm.warc.records import (
    RECORD_SCHEMA,
    Record,
    to_record_batch,
    compute_digest,
    make_record_id,
    with_main_fields,
)
from loglode.operators.core.snapshots import materialize

BATCH_BYTES = 4 << 20

_WARC_MAGIC = b"WARC/"
_MAX_LINE_BYTES = 1 << 20
_CONTENT_LENGTH = re.compile(
    r"\n(?i:content-length):\s*([0-9]{1,18})\s*$", re.MULTILINE
)


def build_response_records(fetches: DataFrame) -> DataFrame:
    """Build a WARC response record from each row of ``record_id``, ``url``, ``date``, ``http_head`` and ``body``.

    ``http_head`` holds the status line and headers. A null head or body is treated as empty; other nulls are omitted.
    """

    def build_record(
        record_id: str, url: str, date: str, http_head: str, body: bytes
    ) -> Record:
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": url,
            "Content-Type": "application/http; msgtype=response",
            "WARC-Payload-Digest": compute_digest(body or b""),
        }
        return Record.new(
            fields, b"%b\r\n\r\n%b" % ((http_head or "").encode(), body or b"")
        )

    def build_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(map(build_record, *batch.to_pydict().values()))
            for batch in split_batches(batches, "body", BATCH_BYTES)
        )

    input_df = fetches.selectExpr(
        "record_id", "url", "date", "http_head", "binary(body) AS body"
    )
    return with_main_fields(input_df.mapInArrow(build_batches, RECORD_SCHEMA))


def list_archives(spark: SparkSession, *paths: str) -> DataFrame:
    """List the files matching the given paths, directories or glob patterns in a ``file`` column."""
    return spark.read.format("binaryFile").load(list(paths)).selectExpr("path AS file")


def read_archives(files: DataFrame) -> DataFrame:
    """Read the records of each plain or gzipped ``file``, with their source file, ``record_number`` and any ``damage``.

    Bytes between records are skipped. Records that are truncated or have an invalid length are returned with the error
    in ``damage``, as is any header recovered from a corrupt gzip member. Reading then resumes at the next valid member.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (
            file for batch in batches for file in batch["file"].drop_null().to_pylist()
        ):
            with open_file(file) as raw:
                offset = 0
                for records, errors in _batch_records(
                    _parse_archive(io.BufferedReader(raw, 1 << 20), file)
                ):
                    rows = to_record_batch(records).append_column(
                        "file", pa.repeat(file, len(records))
                    )
                    rows = rows.append_column(
                        "record_number",
                        pa.array(range(offset, offset := offset + len(records))),
                    )
                    yield rows.append_column("damage", pa.array(errors, pa.string()))

    schema = f"{RECORD_SCHEMA}, file string, record_number long, damage string"
    return with_main_fields(files.select("file").mapInArrow(read_partition, schema))


def _parse_archive(
    raw: io.BufferedReader, file: str
) -> Iterator[tuple[Record, str | None]]:
    head = raw.peek(len(_WARC_MAGIC))
    if not head.startswith(GZIP_MAGIC) and (
        head.startswith(_WARC_MAGIC) or not file.endswith(".gz")
    ):
        yield from _read_until_corrupt(raw)
        return
    gzip_reader = GzipMemberReader(raw)
    while (
        yield from _read_until_corrupt(
            stream := io.BufferedReader(gzip_reader, 1 << 16)
        )
    ):
        stream.detach().skip_damage(_WARC_MAGIC)


def _read_until_corrupt(
    stream: io.BufferedReader,
) -> Generator[tuple[Record, str | None], None, bool]:
    """Yield the records of a stream. Return True if reading stopped at a corrupt gzip member."""
    header = ""
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if not line.startswith(_WARC_MAGIC):
                continue
            header_lines = [line]
            while (line := stream.readline(_MAX_LINE_BYTES)).rstrip(b"\r\n"):
                header_lines.append(line)
            header = b"".join(header_lines).rstrip(b"\r\n").decode(errors="replace")
            yield _read_record_block(header, stream)
            header = ""
    except (EOFError, zlib.error):
        yield Record(header, b""), "bad compression"
        return True
    return False


def _read_record_block(
    header: str, stream: io.BufferedReader
) -> tuple[Record, str | None]:
    if not (length_match := _CONTENT_LENGTH.search(header)):
        return Record(header, b""), "bad length"
    chunks, remaining_bytes = [], int(length_match[1])
    while remaining_bytes and (chunk := stream.read(min(remaining_bytes, BATCH_BYTES))):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    return Record(header, b"".join(chunks)), "truncated" if remaining_bytes else None


def _batch_records(
    parsed_records: Iterable[tuple[Record, str | None]],
) -> Iterator[tuple[list[Record], list[str | None]]]:
    records, errors, size = [], [], 0
    for record, error in parsed_records:
        records.append(record)
        errors.append(error)
        if (size := size + len(record.header) + len(record.block)) >= BATCH_BYTES:
            yield records, errors
            records, errors, size = [], [], 0
    if records:
        yield records, errors


def write_archives(
    records: DataFrame,
    folder: str,
    series: str | Column = "warc",
    file_bytes: int = 1 << 30,
    level: int = 1,
) -> DataFrame:
    """Write records to a new folder as ``part-*.<series>.gz`` files, rolling over at about ``file_bytes``.

    Each file starts with a warcinfo record, and each record is a separate gzip member. Returns one row per
    ``file``, with its ``series``, ``n_records`` and ``n_bytes``.
    """
    output_dir = resolve_new_folder(records.sparkSession, folder)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries, writers = [], {}
        with ExitStack() as open_files:
            for batch in split_batches(batches, "block", BATCH_BYTES):
                for series_name, header, block in zip(*batch.to_pydict().values()):
                    if series_name not in writers:
                        file = f"{output_dir}/part-{TaskContext.get().partitionId():05d}-{len(summaries):03d}.{series_name}.gz"
                        writers[series_name] = open_files.enter_context(
                            _ArchiveWriter(file, series_name, date, level)
                        )
                        summaries.append(writers[series_name].summary)
                    writers[series_name].add(Record(header, block))
                    if writers[series_name].summary["n_bytes"] >= file_bytes:
                        writers.pop(series_name).close()
        if summaries:
            yield pa.RecordBatch.from_pylist(summaries)

    input_df = records.select(F.lit(series).alias("series"), "header", "block")
    return materialize(
        input_df.mapInArrow(
            write_partition, "file string, series string, n_records long, n_bytes long"
        )
    )


class _ArchiveWriter(ExitStack):
    """Writer for one WARC file. The file is committed on close, and never becomes visible if the task fails first."""

    def __init__(self, file: str, series: str, date: str, level: int) -> None:
        super().__init__()
        self._stream = self.enter_context(create_file(file))
        self._level = level
        self.summary = {"file": file, "series": series, "n_records": 0, "n_bytes": 0}
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": make_record_id(file),
            "WARC-Date": date,
            "WARC-Filename": posixpath.basename(file),
            "Content-Type": "application/warc-fields",
        }
        self.add(
            Record.new(fields, b"software: loglode\r\nformat: WARC File Format 1.1\r\n")
        )

    def add(self, record: Record) -> None:
        self.summary["n_records"] += 1
        self.summary["n_bytes"] += self._stream.write(
            compress_member(record.serialized(), self._level)
        )
