"""Raw client lines: validation, quarantine and unnesting into view events.

A line holds ``batch: [{event, properties: {deviceId, hashId, timeSpent}}]``. Only
``timespent-front`` events with a device, an article and a finite time count as
views. Everything here is a projection or ``posexplode`` of the line, so it runs
map-side with no shuffle; the single shuffle is the optional drop of repeated
deliveries, done on the flat (line_id, position) rows because copies of a line
are identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltide.functions.keys import tail_key
from dwelltide.functions.numbers import parse_time_spent

VIEW_EVENT = "timespent-front"
# Scores keep values below this; training also needs values above TRAIN_LOW.
VALUE_LIMIT = 101.0
TRAIN_LOW = -1.0

REASONS = ("no_batch", "not_view", "no_properties", "no_device", "no_article",
           "bad_time", "too_long", "ok")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``: a line delivered twice is a copy and counts once.

    Select the columns you need first: the shuffle carries whatever is left.
    """
    return lines.dropDuplicates(["line_id"])


def line_elements(lines: DataFrame) -> DataFrame:
    """One row per batch element with its 1-based ``position``.

    A line whose batch is null keeps one row with position 0 and a null element;
    an empty batch gives no row.
    """
    exploded = lines.select(
        "*", F.posexplode_outer("batch").alias("pos0", "element"))
    return (exploded
            .where(F.col("batch").isNull() | F.col("element").isNotNull()
                   | (F.size("batch") > 0))
            .withColumn("position",
                        F.when(F.col("batch").isNull(), F.lit(0))
                        .otherwise(F.col("pos0") + 1).cast("int"))
            .drop("pos0"))


def _reason(element: Column, value: Column, batch: Column) -> Column:
    props = element["properties"]
    device = props["deviceId"]
    return (F.when(batch.isNull(), "no_batch")
            .when(element["event"].isNull() | (F.lower(element["event"]) != VIEW_EVENT), "not_view")
            .when(props.isNull(), "no_properties")
            .when(device.isNull() | (device == ""), "no_device")
            .when(props["hashId"].isNull(), "no_article")
            .when(value.isNull(), "bad_time")
            .when(value >= VALUE_LIMIT, "too_long")
            .otherwise("ok"))


def validate_events(lines: DataFrame) -> DataFrame:
    """Every element with the first rule it breaks and both bound checks.

    Columns: the line's columns, ``position``, ``device_id``, ``hash_id``,
    ``value``, ``reason``, ``train_ok``, ``score_ok``.
    """
    elements = line_elements(lines)
    element = F.col("element")
    value = parse_time_spent(element["properties"]["timeSpent"])
    reason = _reason(element, value, F.col("batch"))
    return (elements
            .withColumn("value", value)
            .withColumn("reason", reason)
            .withColumn("device_id", element["properties"]["deviceId"])
            .withColumn("hash_id", element["properties"]["hashId"])
            .withColumn("score_ok", F.col("reason") == "ok")
            .withColumn("train_ok", (F.col("reason") == "ok") & (F.col("value") > TRAIN_LOW))
            .drop("element", "batch"))


def is_raw_view(element: Column) -> Column:
    """Element-level rule for a raw view, ignoring the value bounds."""
    props = element["properties"]
    return ((F.lower(element["event"]) == VIEW_EVENT) & props.isNotNull()
            & props["deviceId"].isNotNull() & (props["deviceId"] != "")
            & props["hashId"].isNotNull()
            & parse_time_spent(props["timeSpent"]).isNotNull())


def raw_views(lines: DataFrame, dedupe: bool = False) -> DataFrame:
    """Unnest lines into valid view events, with no bounds on ``value``.

    Columns: ``line_id, position, hour_start, arrived_at, device_id, article_id,
    value``. ``article_id`` uses the two-character rule of raw ids. With ``dedupe``
    a repeated delivery of a line counts once; maxima and distinct counts do not
    need it, so callers that only take those skip the shuffle. Repeated
    deliveries are exact copies, so the dedupe runs on the flat view rows
    (line_id, position) instead of shuffling whole nested lines.
    """
    views = lines.select(
        "line_id", "hour_start", "arrived_at",
        F.posexplode(F.col("batch")).alias("pos0", "element"))
    element = F.col("element")
    props = element["properties"]
    out = (views.where(is_raw_view(element))
           .select("line_id",
                   (F.col("pos0") + 1).cast("int").alias("position"),
                   "hour_start", "arrived_at",
                   props["deviceId"].alias("device_id"),
                   tail_key(props["hashId"]).alias("article_id"),
                   parse_time_spent(props["timeSpent"]).alias("value")))
    return out.dropDuplicates(["line_id", "position"]) if dedupe else out


def score_views(lines: DataFrame) -> DataFrame:
    """Raw views that a scoring run takes: value below 101, no lower bound."""
    return raw_views(lines).where(F.col("value") < VALUE_LIMIT)


def train_views(lines: DataFrame) -> DataFrame:
    """Raw views that a training run takes: -1 < value < 101."""
    return raw_views(lines).where((F.col("value") < VALUE_LIMIT) & (F.col("value") > TRAIN_LOW))


def reason_counts(validated: DataFrame) -> DataFrame:
    """Number of elements per reason (a tiny table of at most eight rows)."""
    return validated.groupBy("reason").agg(F.count(F.lit(1)).alias("events"))
