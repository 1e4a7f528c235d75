"""Filter log lines and parse their ``MMM d HH:mm:ss host`` syslog headers."""

import calendar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.functions.text import is_long, message_fields

# Syslog uses these month abbreviations regardless of locale.
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_MIN_FIELDS_PATTERN = r"^(?:\S++\s++){3}\S++"
_WHITESPACE = " \t\n\v\f\r"
_DAY_PATTERNS_FROM_20 = {28: "2[0-8]", 29: r"2\d", 30: r"2\d|30", 31: r"2\d|3[01]"}


@dataclass(frozen=True)
class LogCalendar:
    """The year and time zone that syslog headers omit. The system clock and session time zone are never used."""

    year: int
    zone: str = "UTC"

    @property
    def header_pattern(self) -> str:
        """A regular expression matching a valid date and time in the configured year, followed by a host."""
        days_in_month = {
            name: calendar.monthrange(self.year, number)[1]
            for number, name in enumerate(MONTHS, 1)
        }
        date_pattern = "|".join(
            rf"{name}\s++(?:{_DAY_PATTERNS_FROM_20[days]}|1\d|0?[1-9])"
            for name, days in days_in_month.items()
        )
        return rf"^(?i:{date_pattern})\s++(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\s++\S++"

    def has_header(self, line: Column) -> Column:
        """Return whether the line starts with a valid header. The result is never null."""
        return F.coalesce(line.rlike(self.header_pattern), F.lit(False))

    def status(self, line: Column) -> Column:
        """Return why a line is excluded from time series (``missing``, ``short`` or ``bad_header``), or ``ok``."""
        return (
            F.when(line.isNull(), "missing")
            .when(~is_long(line), "short")
            .when(~self.has_header(line), "bad_header")
            .otherwise("ok")
        )


def filter_long_lines(lines: DataFrame) -> DataFrame:
    """Keep rows whose ``line`` meets the minimum length for log mining."""
    return lines.where(is_long(F.col("line")))


def with_header(lines: DataFrame, log_calendar: LogCalendar) -> DataFrame:
    """Add ``epoch_s`` and ``host``, both null if the header is invalid."""
    return _extract_header(lines, log_calendar, log_calendar.header_pattern)


def filter_valid_headers(lines: DataFrame, log_calendar: LogCalendar) -> DataFrame:
    """Keep rows with a valid header and add their ``epoch_s`` and ``host``."""
    return _extract_header(
        lines.where(log_calendar.has_header(F.col("line"))),
        log_calendar,
        _MIN_FIELDS_PATTERN,
    )


def parse_records(
    lines: DataFrame, log_calendar: LogCalendar, strict: bool = False
) -> DataFrame:
    """Add ``valid``, ``epoch_s``, ``host`` and ``message``. Invalid headers yield nulls, or fail if ``strict``."""
    line = F.col("line")
    if strict:
        error_message = F.concat_ws(" ", F.lit("Not a syslog header:"), line)
        lines = lines.where(
            F.assert_true(log_calendar.has_header(line), error_message).isNull()
        )
    is_valid = F.col("host").isNotNull()
    message = F.when(is_valid, F.array_join(message_fields(line), " "))
    return with_header(lines, log_calendar).withColumns(
        {"valid": is_valid, "message": message}
    )


def window_start(seconds: int) -> Column:
    """Round ``epoch_s`` down to the start of its tumbling window of length ``seconds``."""
    return F.col("epoch_s") - F.pmod("epoch_s", F.lit(seconds))


def utc_day() -> Column:
    """Return the UTC date of ``epoch_s``, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.col("epoch_s") / 86_400).cast("int"))


def _extract_header(
    lines: DataFrame, log_calendar: LogCalendar, pattern: str
) -> DataFrame:
    """Extract the header with a single regex match, then parse its fields at fixed offsets from the first colon."""
    colon_pos = "instr(_header, ':')"
    month = f"find_in_set(lower(left(_header, 3)), '{','.join(MONTHS)}')"
    day = f"int(substr(_header, 4, {colon_pos} - 6))"
    time_parts = [
        f"int(substr(_header, {colon_pos} + {offset}, 2))" for offset in (-2, 1, 4)
    ]
    timestamp = F.make_timestamp(
        F.lit(log_calendar.year),
        *map(F.expr, [month, day, *time_parts]),
        F.lit(log_calendar.zone),
    )
    host = F.expr(
        f"trim(LEADING '{_WHITESPACE}' FROM substr(_header, {colon_pos} + 7))"
    )
    matched = lines.withColumn("_header", F.regexp_substr("line", F.lit(pattern)))
    return matched.select(
        *lines.columns, F.unix_seconds(timestamp).alias("epoch_s"), host.alias("host")
    )
