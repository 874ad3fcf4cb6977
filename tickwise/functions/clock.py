"""Exchange clock: epoch milliseconds to exchange wall time and calendar parts.

Bucketing always happens on exchange-local ``TIMESTAMP_NTZ`` values so the
result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise import EXCHANGE_TZ
from tickwise.functions.numeric import col

# Regular session bar starts, in minutes after midnight: 09:30 inclusive to 16:00 exclusive.
SESSION_OPEN_MINUTE = 9 * 60 + 30
SESSION_CLOSE_MINUTE = 16 * 60
# Decision slots: 10:00 to 15:30 every 30 minutes, twelve a day.
FIRST_SLOT_MINUTE = 10 * 60
LAST_SLOT_MINUTE = 15 * 60 + 30
SLOT_STEP_MINUTES = 30
BARS_PER_SESSION = 13

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _utc_wall_from_seconds(seconds: Column) -> Column:
    return F.expr(_EPOCH_NTZ) + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)")
    )


def epoch_ms_to_local(t: Column | str, tz: str = EXCHANGE_TZ) -> Column:
    """Epoch ms (UTC) cut to whole seconds, as exchange wall time without zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _utc_wall_from_seconds(F.floor(col(t) / 1000)))


def instant_to_local(ts: Column | str, tz: str = EXCHANGE_TZ) -> Column:
    """A zone-aware TIMESTAMP shown as exchange wall time without zone."""
    return F.convert_timezone(
        F.lit("UTC"), F.lit(tz), _utc_wall_from_seconds(F.unix_micros(col(ts)) / F.lit(1_000_000))
    )


def local_to_epoch_ms(local: Column | str, tz: str = EXCHANGE_TZ) -> Column:
    """Exchange wall time to epoch milliseconds (UTC)."""
    utc_wall = F.convert_timezone(F.lit(tz), F.lit("UTC"), col(local))
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH_NTZ), utc_wall)


def local_to_instant(local: Column | str, tz: str = EXCHANGE_TZ) -> Column:
    """Exchange wall time to a zone-aware TIMESTAMP (the instant)."""
    return F.timestamp_millis(local_to_epoch_ms(local, tz))


def wall_seconds(local: Column | str) -> Column:
    """Seconds of a wall time since 1970-01-01 00:00 (no zone); for range frames."""
    return F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), col(local))


def minute_of_day(local: Column | str) -> Column:
    local = col(local)
    return F.hour(local) * 60 + F.minute(local)


def in_session(local: Column | str) -> Column:
    m = minute_of_day(local)
    return (m >= SESSION_OPEN_MINUTE) & (m < SESSION_CLOSE_MINUTE)


def weekday(d: Column | str) -> Column:
    """Monday = 0 .. Sunday = 6."""
    return F.weekday(col(d))


def at_minute(d: Column | str, minute: Column | int) -> Column:
    """Date plus a minute-of-day offset, as TIMESTAMP_NTZ."""
    m = F.lit(minute) if isinstance(minute, int) else minute
    return F.make_timestamp_ntz(
        F.year(col(d)), F.month(col(d)), F.dayofmonth(col(d)),
        F.floor(m / 60).cast("int"), (m % 60).cast("int"), F.lit(0),
    )


def weekday_number(d: Column | str) -> Column:
    """Weekdays elapsed since Monday 1970-01-05; consecutive weekdays differ by 1.

    "n weekdays after D" becomes a constant offset n in this numbering, so a
    range window frame can express it. Weekend days share Friday's number + 1.
    """
    days = F.datediff(col(d), F.lit("1970-01-05").cast("date"))
    weeks = F.floor(days / 7)
    wd = days - weeks * 7
    return weeks * 5 + F.least(wd, F.lit(5))


def add_weekdays(d: Column | str, n: int) -> Column:
    """Date n weekdays after d; holidays are not skipped."""
    d = col(d)
    wd = weekday(d)
    base = F.when(wd == 5, F.date_sub(d, 1)).when(wd == 6, F.date_sub(d, 2)).otherwise(d)
    bwd = weekday(base)
    total = bwd + F.lit(n)
    weeks = F.floor(total / 5)
    rem = total - weeks * 5
    return F.date_add(base, (weeks * 7 + rem - bwd).cast("int"))


def monday_of_week(d: Column | str) -> Column:
    """The Monday on or before d."""
    return F.date_sub(col(d), weekday(d))


def previous_monday_strict(d: Column | str) -> Column:
    """The Monday strictly before d."""
    return F.next_day(F.date_sub(col(d), 8), "Mon")
