import tempfile

from pyspark.sql import functions as F
from dwelltide.sources.tables import read_table
from dwelltide.streaming.score_stream import run_score_stream


def _split_by_arrival(spark, sf_dir, folder):
    lines = read_table(spark, sf_dir, "view_batches")
    day = F.date_format("arrived_at", "yyyyMMdd")
    days = sorted(r[0] for r in lines.select(day.alias("d")).distinct().collect())
    return lines, day, days


def test_small_files_share_a_batch(spark, small_dir):
    """The state is merged and written once for all of them, not once per file."""
    root = tempfile.mkdtemp(prefix="stream-files-")
    read_table(spark, small_dir, "view_batches").repartition(3).write.parquet(f"{root}/lines")
    args = [read_table(spark, small_dir, name) for name in ("device_clusters", "dwell_state", "score_state")]
    together, apart = (run_score_stream(spark, f"{root}/lines", f"{root}/{name}", *args, **limit)
                       for name, limit in (("together", {}), ("apart", {"bytes_per_trigger": 1})))
    assert [len(sink.paths.committed(spark)) for sink in (together, apart)] == [1, 3]
    rows = [sorted(f"{r.article_id} {r.cluster} {r.dwell_sum:.6f} {r.view_count}" for r in sink.result().collect()) for sink in (together, apart)]
    assert rows[0] == rows[1] and len(rows[0]) > 100
