"""Timestamp and UTC date expressions. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldwatch.functions.values import ColumnOrName

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

# ISO 8601 with seconds and an offset, which Spark can cast directly.
_STRICT_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)\z"
# Any ISO 8601 calendar format. Groups: year, month, day, hour, minute, second, fraction, offset.
_LENIENT_TIMESTAMP_PATTERN = (
    r"^\s*(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\s*\z"
)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, assuming UTC if it has no offset; null if invalid.

    A plain cast would use the session time zone and would parse `10:30` as that time today.
    """

    def extract_group(group: int, default: str = "") -> Column:
        extracted = F.regexp_extract(text, _LENIENT_TIMESTAMP_PATTERN, group)
        return F.regexp_replace(extracted, "^$", default)

    normalized = F.format_string(
        "%s-%s-%sT%s:%s:%s.%s%s",
        *[extract_group(group) for group in (1, 2, 3)],
        *[extract_group(group, "00") for group in (4, 5, 6, 7)],
        extract_group(8, "Z"),
    )
    return (
        F.when(text.rlike(_STRICT_TIMESTAMP_PATTERN), text)
        .otherwise(normalized)
        .try_cast("timestamp")
    )


def epoch_day(timestamp: ColumnOrName) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def epoch_day_to_timestamp(day: Column) -> Column:
    """Convert an `epoch_day` value to the timestamp at the start of that UTC day."""
    return F.timestamp_seconds(day.cast("long") * SECONDS_PER_DAY)


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(epoch_day(timestamp))


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    return F.trunc(utc_date(timestamp), "month")


def quarter_start(timestamp: ColumnOrName) -> Column:
    return F.trunc(utc_date(timestamp), "quarter")


def add_days(timestamp: ColumnOrName, days: int) -> Column:
    """Add days of exactly 24 hours. An interval would be affected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + days * MICROS_PER_DAY)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional days."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_DAY
