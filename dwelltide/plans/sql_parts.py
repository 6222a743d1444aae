"""Shared pieces of the check SQL (DuckDB dialect) that tests compare jobs with.

Each named report that has a closed-form answer carries a ``*_SQL`` constant next
to its code, written independently of the DataFrame plan, over the tables
registered as views under their own names.
"""

# Signed 32-bit Java String.hashCode of an ASCII/BMP string expression {s}.
_UNSIGNED_HASH = ("(CASE WHEN {s} = '' THEN 0 ELSE list_reduce("
                  "list_transform(string_split({s}, ''), lambda ch: unicode(ch)::BIGINT), "
                  "lambda h, u: (h * 31 + u) % 4294967296) END)")


def java_hash(s: str) -> str:
    u = _UNSIGNED_HASH.format(s=s)
    return f"(CASE WHEN {u} >= 2147483648 THEN {u} - 4294967296 ELSE {u} END)"


def hash_cluster(s: str, k: int = 10) -> str:
    return f"(abs({java_hash(s)}) % {k})::INTEGER"


def tail_key(s: str) -> str:
    return f"(CASE WHEN length({s}) <= 2 THEN '' ELSE left({s}, length({s}) - 2) END)"


def dash_key(s: str) -> str:
    return f"split_part({s}, '-', 1)"


_NUMBER = r"'^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$'"


def parse_time(s: str) -> str:
    v = f"TRY_CAST(regexp_extract({s}, {_NUMBER}, 1) AS DOUBLE)"
    return (f"(CASE WHEN regexp_matches({s}, {_NUMBER}) AND isfinite({v}) THEN {v} END)")


# Every element of every line, 1-based position; {where} filters lines.
RAW_VIEWS_CTE = """
raw_el AS (
  SELECT line_id, hour_start, arrived_at, unnest(batch) AS e,
         generate_subscripts(batch, 1) AS position
  FROM view_batches {where}
),
raw_v AS (
  SELECT line_id, position, hour_start, arrived_at,
         e.properties.deviceId AS device_id,
         TAIL_KEY AS article_id,
         PARSED AS value
  FROM raw_el
  WHERE lower(e.event) = 'timespent-front' AND e.properties IS NOT NULL
    AND e.properties.deviceId IS NOT NULL AND e.properties.deviceId <> ''
    AND e.properties.hashId IS NOT NULL
),
raw_views AS (SELECT * FROM raw_v WHERE value IS NOT NULL)
""".replace("TAIL_KEY", tail_key("e.properties.hashId")).replace(
    "PARSED", parse_time("e.properties.timeSpent"))


def raw_views_cte(where: str = "", source: str = "view_batches") -> str:
    return RAW_VIEWS_CTE.replace("FROM view_batches {where}", f"FROM {source} {where}")


DISTINCT_LINES = "(SELECT * FROM view_batches QUALIFY row_number() OVER (PARTITION BY line_id) = 1)"


SCORE_WINDOW = ("WHERE hour_start >= TIMESTAMPTZ '2026-11-15 09:00:00+00' "
                "AND hour_start < TIMESTAMPTZ '2026-11-15 12:00:00+00'")

# Valid stored dwell cells: integer key and a [sum, count] value.
STORED_CELLS_CTE = """
stored_raw AS (
  SELECT article_id, unnest(map_keys(t_spent)) AS k, unnest(map_values(t_spent)) AS v
  FROM dwell_state
),
stored AS (
  SELECT article_id, TRY_CAST(k AS INTEGER) AS cluster, v[1] AS s, TRY_CAST(v[2] AS BIGINT) AS c
  FROM stored_raw WHERE len(v) = 2 AND TRY_CAST(k AS INTEGER) IS NOT NULL
)
"""

# Resolved cluster of each device in CTE {devices}(device_id).
CLUSTER_CTE = """
cl AS (
  SELECT d.device_id,
         CASE WHEN c.cluster BETWEEN 0 AND 9 THEN c.cluster ELSE HASHC END AS cluster,
         CASE WHEN c.cluster BETWEEN 0 AND 9 THEN 'stored' ELSE 'hash' END AS source
  FROM {devices} d LEFT JOIN device_clusters c ON c.device_id = d.device_id
)
""".replace("HASHC", hash_cluster("d.device_id"))


def cluster_cte(devices: str) -> str:
    return CLUSTER_CTE.replace("{devices}", devices)


# Fold a per-cell delta(article_id, cluster, ds, dc) into stored cells.
FOLD_CTE = """
arts AS (SELECT DISTINCT article_id FROM delta),
keys AS (
  SELECT article_id, unnest(range(0, 10))::INTEGER AS cluster FROM arts
  UNION SELECT s.article_id, s.cluster FROM stored s JOIN arts USING (article_id)
  WHERE s.cluster >= 10
),
cells0 AS (
  SELECT k.article_id, k.cluster, s.cluster IS NOT NULL AS is_stored, s.s, s.c, d.ds, d.dc
  FROM keys k
  LEFT JOIN stored s ON s.article_id = k.article_id AND s.cluster = k.cluster
  LEFT JOIN delta d ON d.article_id = k.article_id AND d.cluster = k.cluster
),
cells1 AS (
  SELECT article_id, cluster, ds, dc,
         (NOT is_stored) OR (dc IS NOT NULL AND (isnan(s) OR s < 0)) AS reset,
         dc IS NOT NULL AND is_stored AND (isnan(s) OR s < 0) AS repaired, s, c
  FROM cells0
),
cells AS (
  SELECT article_id, cluster,
         (CASE WHEN reset THEN 6.0 ELSE s END) + coalesce(ds, 0) AS dwell_sum,
         ((CASE WHEN reset THEN 1 ELSE c END) + coalesce(dc, 0))::BIGINT AS view_count,
         repaired
  FROM cells1
)
"""
