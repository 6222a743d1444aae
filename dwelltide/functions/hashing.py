"""The 32-bit Java string hash and the device buckets built on it.

Devices that have no stored cluster fall back to ``|h| mod k``, and repeatable
cohort slices use ``|h| mod 100 + 1``. ``h`` is Java's ``String.hashCode``:
``h = 31 * h + unit`` over the UTF-16 code units, wrapped to a signed 32-bit
integer. Spark's own ``hash`` is Murmur3 and gives other values.

The expression stays in the JVM: ``aggregate`` folds the code points of the
string (``ascii`` of each one-character substring) in ``bigint`` modulo 2^32, so
that |-2^31| = 2^31 needs no special case. A code point above U+FFFF is two
UTF-16 units (a surrogate pair) and is folded as both.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _fold_unit(h: Column, unit: Column) -> Column:
    return F.pmod(h * 31 + unit, F.lit(_TWO_32))


def java_string_hash(s: Column) -> Column:
    """Signed 32-bit ``String.hashCode`` of ``s`` as bigint; null stays null."""
    n = F.char_length(s)
    points = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                         lambda i: F.ascii(s.substr(i, F.lit(1))).cast("bigint"))
    points = F.when(n == 0, F.array().cast("array<bigint>")).otherwise(points)

    def step(h: Column, cp: Column) -> Column:
        offset = cp - 0x10000
        high = F.lit(0xD800) + F.shiftright(offset, 10)
        low = F.lit(0xDC00) + offset.bitwiseAND(F.lit(0x3FF))
        return F.when(cp <= 0xFFFF, _fold_unit(h, cp)).otherwise(_fold_unit(_fold_unit(h, high), low))

    unsigned = F.aggregate(points, F.lit(0).cast("bigint"), step)
    signed = F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)
    return F.when(s.isNotNull(), signed)


def hash_bucket(device_id: Column, buckets: int = 100) -> Column:
    """Bucket ``|h| mod buckets + 1`` (1-based) as int."""
    return (F.pmod(F.abs(java_string_hash(device_id)), F.lit(buckets)) + 1).cast("int")


def hash_cluster(device_id: Column, k: int = 10) -> Column:
    """Fallback cluster ``|h| mod k`` (0-based) as int."""
    return F.pmod(F.abs(java_string_hash(device_id)), F.lit(k)).cast("int")
