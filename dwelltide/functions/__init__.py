"""Column expressions. Every function takes and returns ``pyspark.sql.Column``."""

from dwelltide.functions.keys import dash_key, tail_key
from dwelltide.functions.hashing import java_string_hash, hash_bucket, hash_cluster
from dwelltide.functions.epochs import (
    epoch_millis, epoch_day_label, epoch_month_label, utc_date, day_diff, month_diff,
)
from dwelltide.functions.numbers import parse_time_spent, clamp
from dwelltide.functions.vectors import (
    vector_healthy, argmax_position, divide_maps, seeded_normal_vector,
)

__all__ = [
    "dash_key", "tail_key", "java_string_hash", "hash_bucket", "hash_cluster",
    "epoch_millis", "epoch_day_label", "epoch_month_label", "utc_date", "day_diff",
    "month_diff", "parse_time_spent", "clamp", "vector_healthy", "argmax_position",
    "divide_maps", "seeded_normal_vector",
]
