"""Helpers for report timestamps, delta dates and durations, independent of session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinslot.functions.expressions import let
from twinslot.functions.text import trimmed

# Placeholder values the source uses for a missing finish time.
FINISH_PLACEHOLDERS = ("", "null", "none", "undefined", "0", "00000000")

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})"
    r"(?:T([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9]))?"
    r"(?:Z|(?<sign>[+-])([01][0-9]|2[0-3])(?::?([0-5][0-9]))?)?)?\z"
)
# Year, month, day, hour, minute, second, and the signed hours and minutes of the UTC offset. The
# leading zeros make omitted components default to zero.
_TIMESTAMP_PARTS_TEMPLATE = "$1 $3 $4 0$5 0$6 0$7 ${sign}0$9 ${sign}0$10"


def to_utc_ntz(value: datetime) -> Column:
    """Convert ``value`` to a UTC ``timestamp_ntz``. Naive datetimes are assumed to be UTC."""
    if value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def iso_text(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS``, with six-digit microseconds if nonzero."""
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20,6)")


def is_valid_finish(finish: Column) -> Column:
    """Check that a finish time is neither null nor a source placeholder."""
    return finish.isNotNull() & ~F.lower(trimmed(finish)).isin(*FINISH_PLACEHOLDERS)


def utc_text(time: Column) -> Column:
    """Normalize a reported timestamp to ``YYYY-MM-DDTHH:MM:SS`` in UTC for string comparison.

    Unparseable values are kept, minus fractional seconds and time zone, so they still match the
    same value in the next report.
    """
    iso_string = F.regexp_replace(
        trimmed(F.coalesce(time, F.lit(""))), r"\A([^ ]*) ", "$1T"
    )
    return let(
        F.regexp_replace(iso_string, r"\.[0-9]+", ""),
        lambda text: F.coalesce(
            _normalize_timestamp_text(text),
            F.rtrim(
                F.regexp_replace(text, r"[+-][0-9]{2}:?[0-9]{2}\z", ""), F.lit("Z")
            ),
        ),
    )


def _normalize_timestamp_text(text: Column) -> Column:
    def make_utc_timestamp(parts: Column) -> Column:
        local_ts = F.try_make_timestamp_ntz(*(parts[index] for index in range(6)))
        return local_ts - F.make_dt_interval(hours=parts[6], mins=parts[7])

    parts = F.split(
        F.regexp_replace(text, _TIMESTAMP_PATTERN, _TIMESTAMP_PARTS_TEMPLATE), " "
    ).cast("array<int>")
    return let(
        F.when(text.rlike(_TIMESTAMP_PATTERN), let(parts, make_utc_timestamp)),
        lambda utc_ts: F.when(F.year(utc_ts).between(1, 9999), iso_text(utc_ts)),
    )


def day_text(time: Column) -> Column:
    """Return the date of a reported timestamp as ``YYYYMMDD``, in its original time zone."""
    return F.substring(F.replace(trimmed(time), F.lit("-")), 1, 8)


def is_dated(time: Column) -> Column:
    """Check whether a reported timestamp starts with a valid date."""
    iso_date = F.regexp_replace(
        day_text(time), r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3"
    )
    return iso_date.contains("-") & iso_date.try_cast("date").isNotNull()


def run_duration_text(seconds: Column) -> Column:
    """Format whole seconds as ``7s``, ``3m 7s`` or ``26h 3m``."""
    return F.when(seconds < 60, _format_with_unit(seconds, "s")).otherwise(
        _format_two_units(seconds, " ")
    )


def batch_duration_text(milliseconds: Column) -> Column:
    """Format whole milliseconds as ``250ms``, ``4.0s``, ``3m7s`` or ``1h5m``."""
    tenths = _int_div(milliseconds + 50, 100)
    return (
        F.when(milliseconds < 1_000, _format_with_unit(milliseconds, "ms"))
        .when(
            milliseconds < 60_000,
            _format_with_unit((tenths / 10).cast("decimal(3,1)"), "s"),
        )
        .otherwise(_format_two_units(_int_div(milliseconds, 1_000), ""))
    )


def _format_two_units(seconds: Column, separator: str) -> Column:
    hours = _format_with_unit(_int_div(seconds, 3_600), "h")
    minutes = _format_with_unit(_int_div(seconds % 3_600, 60), "m")
    minutes_seconds = F.concat_ws(
        separator, minutes, _format_with_unit(seconds % 60, "s")
    )
    return F.when(seconds < 3_600, minutes_seconds).otherwise(
        F.concat_ws(separator, hours, minutes)
    )


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _format_with_unit(number: Column, unit: str) -> Column:
    return F.concat(number.cast("string"), F.lit(unit))
