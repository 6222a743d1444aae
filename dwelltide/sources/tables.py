"""Readers and writers.

Tables live as Parquet under a root folder, one ``<name>.parquet`` each, and are
read with the declared schema so that a scan never infers types and Catalyst can
prune columns and push filters into the reader.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwelltide.sources.schemas import COHORT_DEVICES, RAW_LINE_SCHEMA, SCHEMAS, VIEW_HISTORY


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_raw_lines_json(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read gzipped client JSON lines (``{"batch": [...]}``) with a declared schema.

    Lines that fail to parse keep a null ``batch`` and are quarantined downstream
    instead of failing the job.
    """
    return spark.read.schema(RAW_LINE_SCHEMA).option("mode", "PERMISSIVE").json(list(paths))


def raw_hour_paths(root: str, day: date, hours: Iterable[int] | None = None) -> list[str]:
    """Folders ``yyyy/MM/dd/HH`` of one day: all hours, or the listed ones."""
    base = f"{root.rstrip('/')}/{day:%Y/%m/%d}"
    if hours is None:
        return [f"{base}/*"]
    return [f"{base}/{h:02d}" for h in hours]


def read_hour_folders(spark: SparkSession, root: str) -> DataFrame:
    """Client JSON lines of all folders ``yyyy/MM/dd/HH`` under ``root``, with their folder.

    Columns: ``hour_start`` (of the folder, UTC), ``path``, ``batch``, and ``broken``, the
    text of a line that is no whole JSON object. However much of a broken line is
    readable, its ``batch`` is null.
    """
    lines = spark.read.text(f"{root.rstrip('/')}/*/*/*/*").select("value", F.col("_metadata.file_path").alias("path"))
    schema = T.StructType([*RAW_LINE_SCHEMA.fields, T.StructField("broken", T.StringType())])
    parsed = F.from_json("value", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken"})
    part = lambda i: F.regexp_extract("path", r"/(\d{4})/(\d\d)/(\d\d)/(\d\d)/[^/]+$", i).cast("int")
    hour = F.make_timestamp(part(1), part(2), part(3), part(4), F.lit(0), F.lit(0), F.lit("UTC"))
    return lines.select("path", hour.alias("hour_start"), parsed.alias("line")).select(
        "hour_start", "path", F.when(F.col("line.broken").isNull(), F.col("line.batch")).alias("batch"), "line.broken")


def read_cohort(spark: SparkSession, path: str) -> DataFrame:
    """Device ids of a training cohort from CSV with a header, or from Parquet."""
    if path.endswith(".csv"):
        return spark.read.schema(COHORT_DEVICES).option("header", True).csv(path)
    return spark.read.schema(COHORT_DEVICES).parquet(path)


def select_days(days: Iterable[date], excluded: Iterable[date] = (), padding: bool = False,
                today: date | None = None, max_padding: int = 3) -> list[date]:
    """Days to read: the listed ones, plus with ``padding`` the 1..3 days after the
    latest listed day that are before ``today``; exclusions apply last."""
    chosen = set(days)
    if padding and chosen:
        if today is None:
            raise ValueError("padding needs today")
        last = max(chosen)
        for step in range(1, max_padding + 1):
            day = last + timedelta(days=step)
            if day < today:
                chosen.add(day)
    return sorted(chosen - set(excluded))


def history_day_paths(root: str, days: Iterable[date], event_type: str) -> list[str]:
    """Folders ``yyyy/MM/dd/<event type>`` of processed events for the given days."""
    return [f"{root.rstrip('/')}/{d:%Y/%m/%d}/{event_type}" for d in days]


def read_history_days(spark: SparkSession, root: str, days: Iterable[date],
                      event_type: str = "timeSpentFrontEvents",
                      legacy_root: str | None = None,
                      legacy_before: date = date(2018, 6, 26)) -> DataFrame:
    """Processed events from a day-folder layout; older days may sit under a legacy root.

    Missing columns (``appName`` in old files) come back as null.
    """
    days = list(days)
    new_days = [d for d in days if legacy_root is None or d >= legacy_before]
    old_days = [d for d in days if legacy_root is not None and d < legacy_before]
    frames = []
    for base, chosen in ((root, new_days), (legacy_root, old_days)):
        if chosen:
            frames.append(spark.read.schema(_history_file_schema())
                          .parquet(*history_day_paths(base, chosen, event_type)))
    if not frames:
        return spark.createDataFrame([], _history_file_schema())
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def _history_file_schema() -> T.StructType:
    """Columns stored in a day folder; day and type come from the folder names."""
    return T.StructType([f for f in VIEW_HISTORY.fields if f.name not in ("event_day", "event_type")])


def recent_hours(as_of: datetime, lag: timedelta = timedelta(minutes=20),
                 span: int = 3) -> list[datetime]:
    """Hour starts a scoring run reads at clock time ``as_of`` (UTC).

    With t = as_of - lag and h its hour, the hours max(0, h - span + 1) .. h of
    t's day; the window never crosses midnight.
    """
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    t = as_of.astimezone(timezone.utc) - lag
    day_start = t.replace(hour=0, minute=0, second=0, microsecond=0)
    return [day_start + timedelta(hours=h) for h in range(max(0, t.hour - span + 1), t.hour + 1)]


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot at ``path`` and return it read back.

    Reading back cuts the lineage, so the next step starts from stored files.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path)
