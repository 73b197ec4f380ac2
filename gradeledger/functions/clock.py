"""UTC days and time slots that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def time_bucket(instant: str, seconds: int) -> Column:
    """The number of the slot that holds a timestamp column, for slots of that length since 1970."""
    return F.expr(f"floor(unix_seconds({instant}) / {seconds})")


def utc_date(instant: str) -> Column:
    """The UTC day of a timestamp column."""
    return F.date_from_unix_date(time_bucket(instant, DAY).cast("int"))


def utc_week_start(instant: str) -> Column:
    """The Monday of a timestamp column's UTC week."""
    day = utc_date(instant)
    return F.date_sub(day, F.weekday(day))


def utc_month_start(instant: str) -> Column:
    """The first day of a timestamp column's UTC month."""
    return F.trunc(utc_date(instant), "month")
