"""Detect credentials in text using known regex patterns and the entropy of token-like strings."""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.llm.common.documents import doc_id, text


class Finding(NamedTuple):
    """A detected secret of type ``kind``, spanning code points ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class SecretPattern(NamedTuple):
    """A regex rule: the last group of each leftmost match is a secret if it has at least ``least_length`` characters."""

    kind: str
    pattern: str
    least_length: int


class CharacterClass(NamedTuple):
    """An entropy rule: in a run of ``characters``, flag every ``window`` with at least ``least_bits`` per character.

    The run must also contain a match for the ``required`` pattern.
    """

    kind: str
    characters: str
    window: int
    least_bits: float
    required: str = ""


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]{16,})", 20),
    SecretPattern("hex", r"([0-9a-f]{24,})", 24),
)

# Each threshold is slightly below the entropy of a random window of that alphabet, and above that of words and numbers.
# CamelCase identifiers also reach the base62 threshold, but rarely contain a digit.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 20, 3.0),
    CharacterClass("entropy_base32", "A-Z2-7", 20, 3.6),
    CharacterClass("entropy_base36", "a-z0-9", 20, 3.4),
    CharacterClass("entropy_base62", "A-Za-z0-9", 20, 3.7, required="[0-9]"),
    CharacterClass("entropy_base64", r"A-Za-z0-9+/_\-", 20, 3.9),
)

_MIN_KEY_LENGTH = min(char_class.window for char_class in CHARACTER_CLASSES)
_PLAIN_PATH_SEGMENT = re.compile(r"(?:^|/)[A-Z]?[a-z_-]{3,}+(?=/|$)")


@dataclass(frozen=True)
class AllowList:
    """Known false positives for entropy detection: exact ``values``, and candidates matching any of ``patterns``."""

    values: frozenset[str] = frozenset()
    patterns: tuple[str, ...] = (
        # Plain numbers, and ordinary words that may be concatenated, capitalized or uppercase.
        r"^[0-9+/_-]+$",
        r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]++(?![a-z])|[+/_-])++$",
        # UUIDs, integrity hashes, placeholders and alphabet sequences.
        r"^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
        r"^sha(?:1|256|384|512)-",
        r"(?i)example|placeholder|changeme|xxxxx",
        r"(?i)abcdefgh|01234567",
    )

    def allows(self, candidate: str) -> bool:
        """Check the allow list. A plain directory name such as ``examples`` doesn't exempt a key in the same path."""
        remainder = _PLAIN_PATH_SEGMENT.sub("", candidate)
        return candidate in self.values or (
            self._finds(candidate)
            and (len(remainder) < _MIN_KEY_LENGTH or self._finds(remainder))
        )

    def _finds(self, candidate: str) -> bool:
        return any(re.search(pattern, candidate) for pattern in self.patterns)


@dataclass(frozen=True)
class SecretScanner:
    """Reports all matches of the regex rules in ``shapes``, plus high-entropy strings not on the ``allow_list``.

    With ``whole_matches``, a regex finding spans the entire match, such as an assignment including the variable name.
    """

    shapes: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: AllowList = AllowList()
    whole_matches: bool = False

    def scan(self, texts: pa.Array) -> list[list[Finding]]:
        """Return the findings for each text, sorted by start offset and then by rule order."""
        findings = [[] for _ in range(len(texts))]
        for kind, pattern, min_length in self.shapes:
            for row, match in _iter_matches(texts, pattern):
                if len(match[match.lastindex]) >= min_length:
                    findings[row].append(
                        Finding(
                            kind,
                            *match.span(0 if self.whole_matches else match.lastindex),
                        )
                    )
        if self.classes:
            alphabet = "".join(char_class.characters for char_class in self.classes)
            min_window = min(char_class.window for char_class in self.classes)
            for row, candidate in _iter_matches(
                texts, f"[{alphabet}]{{{min_window},}}"
            ):
                if not self.allow_list.allows(candidate[0]):
                    findings[row] += self._random_stretches(
                        candidate[0], candidate.start()
                    )
        return [
            sorted(row_findings, key=lambda finding: finding.start)
            for row_findings in findings
        ]

    def _random_stretches(self, candidate: str, offset: int) -> Iterator[Finding]:
        """Yield a candidate's high-entropy spans, skipping those fully covered by earlier character classes."""
        covered = np.zeros(len(candidate), bool)
        for kind, characters, window, min_entropy, required in self.classes:
            runs = re.finditer(f"[{characters}]{{{window},}}", candidate)
            for run in (
                run
                for run in runs
                if re.search(required, run[0]) and not self.allow_list.allows(run[0])
            ):
                for start, end in find_high_entropy_spans(run[0], window, min_entropy):
                    if not (
                        span_covered := covered[run.start() + start : run.start() + end]
                    ).all():
                        span_covered.fill(True)
                        yield Finding(
                            kind,
                            offset + run.start() + start,
                            offset + run.start() + end,
                        )


def window_entropies(run: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy in bits of each sliding window, updating character counts incrementally."""
    n_log_n = [count * math.log2(count or 1) for count in range(window + 1)]
    counts, total = dict.fromkeys(run, 0), 0.0
    for i, char_in in enumerate(run):
        total += n_log_n[counts[char_in] + 1] - n_log_n[counts[char_in]]
        counts[char_in] += 1
        if i + 1 >= window:
            yield (n_log_n[window] - total) / window
            char_out = run[i + 1 - window]
            total += n_log_n[counts[char_out] - 1] - n_log_n[counts[char_out]]
            counts[char_out] -= 1


def find_high_entropy_spans(
    run: str, window: int, min_entropy: float
) -> list[tuple[int, int]]:
    """Return the maximal spans covered by windows with at least ``min_entropy`` bits per character."""
    spans = []
    for start, entropy in enumerate(window_entropies(run, window)):
        if round(entropy, 9) >= min_entropy:
            spans.append(
                (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start,
                    start + window,
                )
            )
    return spans


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield every leftmost match with its row index. Arrow prefilters the texts, since few contain a match."""
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return (
        (row, match)
        for row in rows.to_pylist()
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII)
    )


def scan_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), mask: str = "[SECRET]"
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``findings`` (``kind``, ``start``, ``end``) and the ``redacted`` text.

    Offsets are in code points. Findings of different kinds may overlap, in which case they share a single mask. Null
    text is treated as empty and has no findings. Rows are scanned independently, so null ids and duplicate rows need no
    special handling. Long texts are scanned in full, other columns are ignored, and empty input returns no rows. No
    shuffle is required.
    """

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def detect_secrets(texts: pa.Array) -> pa.Array:
        finding_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        return pa.array(scanner.scan(texts), pa.list_(finding_type))

    scanned = docs.select(doc_id(), text(), detect_secrets(text()).alias("findings"))
    return scanned.select(
        "doc_id", "findings", _redact_findings(mask).alias("redacted")
    )


def _redact_findings(mask: str) -> Column:
    def apply_mask(original: str, findings: list[dict]) -> str:
        parts, cursor = [], 0
        for finding in findings:
            if finding["start"] >= cursor:
                parts += [original[cursor : finding["start"]], mask]
            cursor = max(cursor, finding["end"])
        return "".join([*parts, original[cursor:]])

    @F.arrow_udf("string")
    def redact(texts: pa.Array, findings: pa.Array) -> pa.Array:
        return pa.array(
            map(apply_mask, texts.to_pylist(), findings.to_pylist()), pa.string()
        )

    return redact("text", "findings")
