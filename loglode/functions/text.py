"""Expressions that extract fields, words and message kinds from log lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SHORT_LINE_LENGTH = 50

_HEADER_FIELDS = r"^\S*+(?:\s++\S*+){0,3}"

_CJ_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
_LETTER = rf"[\p{{L}}&&[^{_CJ_SCRIPTS}]]"
_DIGIT_OR_MARK = rf"[\p{{N}}\p{{M}}&&[^{_CJ_SCRIPTS}]]"
_TOKEN_PATTERN = "|".join(
    [
        rf"""(?:{_LETTER}++(?:[\p{{Pd}}_.'"](?={_LETTER}))?|{_DIGIT_OR_MARK}++)++""",
        r"[\p{IsHan}&&\P{S}]++",
        r"[\p{IsHiragana}&&\p{L}][\p{IsHiragana}ー&&\p{L}]*+",
        r"[\p{IsKatakana}&&\p{L}][\p{IsKatakana}ー&&\p{L}]*+",
    ]
)
_ALPHABETIC_TOKEN_PATTERN = r"(?<![^ ])\p{L}++(?![^ ])"
_ASCII_WORD_PATTERN = (
    r"""[a-z](?<![a-z0-9].)(?<![a-z][-_.'"].)[a-z]*+(?![0-9]|[-_.'"][a-z])"""
)


def is_long(line: Column, short_length: int = SHORT_LINE_LENGTH) -> Column:
    """Check whether the line exceeds ``short_length`` UTF-16 code units. Shorter lines have too little text to mine."""
    return (F.length(line) > short_length) | (
        F.octet_length(F.encode(line, "UTF-16LE")) > 2 * short_length
    )


def extract_message(line: Column) -> Column:
    """Strip the first four fields, whether or not they form a valid header.

    Fields are delimited by ASCII whitespace. An indented line starts with an empty field.
    """
    return F.regexp_replace(line, _HEADER_FIELDS, "")


def message_fields(line: Column) -> Column:
    """Return the fields after the first four, unchanged and in order."""
    return F.array_remove(F.split(extract_message(line), r"\s+"), "")


def without_numbers(fields: Column) -> Column:
    """Drop fields that consist only of ASCII digits."""
    return F.filter(fields, lambda field: field.rlike("[^0-9]"))


def with_letters(fields: Column) -> Column:
    """Keep fields that contain an ASCII letter."""
    return F.filter(fields, lambda field: field.rlike("[A-Za-z]"))


def words(text: Column) -> Column:
    """Tokenize text into lowercase words, preserving order and duplicates.

    A token is a sequence of letters, digits and combining marks, with a single dash, underscore, period or quote
    allowed between two letters. Han, hiragana and katakana form separate tokens. Only fully alphabetic tokens
    count as words, so identifiers such as ``net0``, ``key_check`` or ``a.example`` are dropped entirely.

    ASCII text, the common case in logs, takes a single-pass fast path. Other text is tokenized before lowercasing,
    because a letter's lowercase form can be context-dependent and is not always a letter.
    """
    tokens = F.array_join(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), " ")
    lowercase_tokens = F.collate(F.lower(F.collate(tokens, "UNICODE")), "UTF8_BINARY")
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(
        is_ascii, F.regexp_extract_all(F.lower(text), F.lit(_ASCII_WORD_PATTERN), 0)
    ).otherwise(
        F.regexp_extract_all(lowercase_tokens, F.lit(_ALPHABETIC_TOKEN_PATTERN), 0)
    )


def message_kind(line: Column) -> Column:
    """Join the message's words with ``_``. Lines that differ only in numbers and identifiers get the same kind."""
    return F.array_join(words(extract_message(line)), "_")
