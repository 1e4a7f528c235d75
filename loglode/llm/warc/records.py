"""WARC record utilities: header parsing, digests and conversion to rows."""

import hashlib
import re
import string
import uuid
from collections.abc import Iterable, Mapping
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_SCHEMA = "header string, block binary"

_MAIN_FIELDS = {
    "warc_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "target_uri": "warc-target-uri",
    "block_digest": "warc-block-digest",
}
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")

# The RFC 4648 Base32 alphabet, and a lookup table from each 10-bit value to its two characters.
_BASE32 = string.ascii_uppercase + "234567"
_BASE32_PAIRS = [high + low for high in _BASE32 for low in _BASE32]


class HeaderFields:
    """The parsed ``name: value`` fields that follow the first line of a WARC or HTTP header."""

    def __init__(self, head: str) -> None:
        unfolded = (
            _FOLDED_LINE.sub(" ", head) if "\n " in head or "\n\t" in head else head
        )
        first_line, *lines = unfolded.split("\n")
        self.first_line = first_line.strip()
        self.pairs = [
            (name.strip(), value.strip())
            for name, colon, value in (line.partition(":") for line in lines)
            if colon
        ]
        self._first = {name.lower(): value for name, value in reversed(self.pairs)}

    def get(self, lower_case_name: str, default: str | None = None) -> str | None:
        """Return the first value of a field, or ``default`` if it is missing."""
        return self._first.get(lower_case_name, default)

    def as_dict(self) -> dict[str, str | list[str]]:
        """Return all fields, preserving the case of their names. Repeated fields map to a list of values."""
        values_by_name = {}
        for name, value in self.pairs:
            values_by_name.setdefault(name, []).append(value)
        return {
            name: values[0] if len(values) == 1 else values
            for name, values in values_by_name.items()
        }


class Record(NamedTuple):
    """A WARC record. The ``header`` runs from the version line to the end of the last field."""

    header: str
    block: bytes

    @classmethod
    def new(cls, fields: Mapping[str, str | None], block: bytes) -> Self:
        """Build a record from the non-null fields, adding the block's digest and length. Line breaks are escaped."""
        all_fields = {
            **fields,
            "WARC-Block-Digest": compute_digest(block),
            "Content-Length": len(block),
        }
        lines = [
            f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
            for name, value in all_fields.items()
            if value is not None
        ]
        return cls("\r\n".join(["WARC/1.1", *lines]), block)

    def serialized(self) -> bytes:
        return b"%b\r\n\r\n%b\r\n\r\n" % (self.header.encode(), self.block)


def to_record_batch(records: Iterable[Record]) -> pa.RecordBatch:
    """Convert records to an Arrow batch matching ``RECORD_SCHEMA``. Requires at least one record."""
    headers, blocks = zip(*records)
    return pa.record_batch(
        {
            "header": pa.array(headers, pa.string()),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def with_main_fields(records: DataFrame) -> DataFrame:
    """Add ``warc_type``, ``record_id``, ``refers_to``, ``target_uri`` and ``block_digest``, null if missing."""
    field_exprs = {
        column: F.regexp_extract(
            "header", rf"\n(?i:{name}):(?:[ \t]|\r?\n[ \t])*([^\r\n]*\S)", 1
        )
        for column, name in _MAIN_FIELDS.items()
    }
    return records.select(
        *(
            F.nullif(expr, F.lit("")).alias(column)
            for column, expr in field_exprs.items()
        ),
        "*",
    )


def make_record_id(*parts: object) -> str:
    """Build a deterministic record ID from ``parts``, so that reruns produce the same IDs."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def compute_digest(data: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + _encode_base32(hashlib.sha1(data).digest())


def verify_digest(labeled_digest: str | None, data: bytes) -> bool | None:
    """Check a Base32 or hex digest against the data. Return None if it is missing or its algorithm is unknown."""
    label, _, expected = (labeled_digest or "").partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return expected.upper().rstrip("=") in (
        actual.hex().upper(),
        _encode_base32(actual),
    )


def _encode_base32(digest: bytes) -> str:
    """Encode a digest as unpadded Base32, twice as fast as the ``base64`` module."""
    num_bits = 8 * len(digest)
    value = int.from_bytes(digest) << 10
    return "".join(
        [_BASE32_PAIRS[value >> shift & 1023] for shift in range(num_bits, 0, -10)]
    )[: (num_bits + 4) // 5]
