"""Epoch and calendar helpers. Results never depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clients send epoch seconds or epoch milliseconds; values below this are seconds.
SECONDS_LIMIT = 15_000_000_000
MS_PER_DAY = 86_400_000
# A "month" in age reports is 30 days of milliseconds.
MS_PER_30_DAYS = 2_592_000_000


def epoch_millis(x: Column) -> Column:
    """Epoch milliseconds from a value in seconds (below 15e9) or milliseconds."""
    return F.when(x < SECONDS_LIMIT, F.try_multiply(x, F.lit(1000))).otherwise(x)


def epoch_day_label(x: Column) -> Column:
    """'yyyy/MM/dd' of the UTC day of an epoch value; null or failure gives 1970/01/01."""
    day = F.date_from_unix_date(F.floor(epoch_millis(x) / F.lit(MS_PER_DAY)).try_cast("int"))
    return F.coalesce(F.date_format(day, "yyyy/MM/dd"), F.lit("1970/01/01"))


def epoch_month_label(x: Column) -> Column:
    """'yyyy/MM' of the UTC day of an epoch value; null or failure gives 1970/01."""
    day = F.date_from_unix_date(F.floor(epoch_millis(x) / F.lit(MS_PER_DAY)).try_cast("int"))
    return F.coalesce(F.date_format(day, "yyyy/MM"), F.lit("1970/01"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_date_from_millis(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).try_cast("int"))


def day_diff(later: Column, earlier: Column) -> Column:
    """Signed whole days from date ``earlier`` to date ``later``."""
    return F.datediff(later, earlier)


def month_diff(later_ms: Column, earlier_ms: Column) -> Column:
    """Difference of two epoch-millisecond values in 30-day months, as a fraction."""
    return (later_ms - earlier_ms).cast("double") / F.lit(float(MS_PER_30_DAYS))
