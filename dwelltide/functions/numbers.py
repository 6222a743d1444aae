"""Number parsing and clamping."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, allowing blanks around.
DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def parse_time_spent(text: Column) -> Column:
    """Parse a client's time-spent text: trimmed, finite decimal, exponent allowed.

    '12.345', ' 8 ', '1e1' and '-3' parse; 'abc', '', 'NaN', '12,5' and null give null.
    """
    # No match extracts '', which try_cast turns into null; abs(v) < inf is false
    # for NaN (the largest double in Spark) and for overflow to +-inf.
    value = F.regexp_extract(text, DECIMAL_PATTERN, 1).try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def clamp(x: Column, low: float, high: float) -> Column:
    """Clamp to [low, high]. Drop null and NaN first: ``least`` treats NaN as largest."""
    return F.greatest(F.least(x, F.lit(float(high))), F.lit(float(low)))
