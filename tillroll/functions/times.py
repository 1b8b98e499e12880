"""UTC timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def time_literal(epoch_micros: int | None) -> Column:
    """Return a timestamp literal, or null if ``epoch_micros`` is None."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("long"))


def micros_since_period_start(ts: Column | str, period: timedelta) -> Column:
    """Return the microseconds since the start of the epoch-aligned period containing ``ts``."""
    return F.pmod(F.unix_micros(ts), F.lit(to_micros(period)))


def period_start(ts: Column | str, period: timedelta) -> Column:
    """Truncate ``ts`` to the start of its epoch-aligned period."""
    return F.timestamp_micros(F.unix_micros(ts) - micros_since_period_start(ts, period))


def period_index(ts: Column | str, period: timedelta) -> Column:
    """Return the index of the period containing ``ts``, counted from the epoch."""
    start_micros = F.unix_micros(ts) - micros_since_period_start(ts, period)
    return F.call_function("div", start_micros, F.lit(to_micros(period)))


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Shift ``ts`` by a fixed offset, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(offset))


def timestamp_sequence(start: Column | str, count: int, interval: timedelta) -> Column:
    """Return an array of ``count`` timestamps, ``interval`` apart, beginning at ``start``."""
    start_micros = F.unix_micros(start)
    step = to_micros(interval)
    epoch_micros = F.sequence(
        start_micros, start_micros + (count - 1) * step, F.lit(step).cast("long")
    )
    return F.transform(epoch_micros, lambda value: F.timestamp_micros(value))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """Return the first day of the UTC month containing ``ts``."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return F.pmod(period_index(ts, HOUR), F.lit(24)).cast("int")


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at 00:00 UTC on ``date``."""
    return F.timestamp_micros(F.unix_date(date).cast("long") * to_micros(DAY))


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format ``ts`` as ISO-8601 in UTC, with 0, 3 or 6 fractional digits as needed."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    datetime_str = F.timestamp_add("SECOND", period_index(ts, SECOND), epoch).cast(
        "string"
    )
    micros = micros_since_period_start(ts, SECOND)
    fraction = F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    fraction_len = F.when(micros == 0, 0).when(micros % 1000 == 0, 4).otherwise(7)
    return F.concat(
        F.replace(datetime_str, F.lit(" "), F.lit("T")),
        F.left(fraction, fraction_len),
        F.lit("Z"),
    )


_ISO_MINUTE_PATTERN = r"^(?:\d{4}|[+-]\d{4,6})-\d\d-\d\dT\d\d:\d\d"
_ISO_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)\z"
_ISO_EXTENDED_PATTERN = rf"{_ISO_MINUTE_PATTERN}:\d\d(?:\.\d+)?{_ISO_ZONE_PATTERN}"
_ISO_BASIC_PATTERN = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)"


def parse_zoned_iso(text: Column) -> Column:
    """Parse a zoned ISO-8601 timestamp, truncated to microseconds; return null for other input.

    Accepts calendar dates in extended or basic format, with a decimal point or comma.
    """
    basic = F.regexp_replace(text, r"^(\d{8}T\d{4})(?=[Z+-])", r"$1\00")
    extended = F.regexp_replace(basic, _ISO_BASIC_PATTERN, "$1-$2-$3T$4:$5:$6")
    with_seconds = F.regexp_replace(
        extended, rf"({_ISO_MINUTE_PATTERN})(?=[Z+-])", "$1:00"
    )
    normalised = F.regexp_substr(
        F.translate(with_seconds, ",", "."), F.lit(_ISO_EXTENDED_PATTERN)
    )
    return (
        F.when(text.rlike(_ISO_EXTENDED_PATTERN), text)
        .otherwise(normalised)
        .try_cast("timestamp")
    )
