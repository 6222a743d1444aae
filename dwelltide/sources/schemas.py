"""Declared schemas of every input and state table (no inference at run time)."""

from pyspark.sql import types as T

RAW_PROPERTIES_TYPE = T.StructType([
    T.StructField("deviceId", T.StringType()),
    T.StructField("hashId", T.StringType()),
    T.StructField("timeSpent", T.StringType()),
])

RAW_EVENT_TYPE = T.StructType([
    T.StructField("event", T.StringType()),
    T.StructField("properties", RAW_PROPERTIES_TYPE),
])

RAW_BATCH_TYPE = T.ArrayType(RAW_EVENT_TYPE)

# A client JSON line as delivered in an hour folder: {"batch": [...]}.
RAW_LINE_SCHEMA = T.StructType([T.StructField("batch", RAW_BATCH_TYPE)])

VIEW_BATCHES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("batch", RAW_BATCH_TYPE),
])

VIEW_HISTORY = T.StructType([
    T.StructField("deviceId", T.StringType()),
    T.StructField("hashId", T.StringType()),
    T.StructField("overallTimeSpent", T.DoubleType()),
    T.StructField("shortTime", T.DoubleType()),
    T.StructField("appName", T.StringType()),
    T.StructField("tenant", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("categoryWhenEventHappened", T.StringType()),
    T.StructField("eventTimestamp", T.LongType()),
    T.StructField("event_day", T.DateType()),
    T.StructField("event_type", T.StringType()),
])

ARTICLES = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("createdAt", T.TimestampType()),
    T.StructField("newsLanguage", T.StringType()),
    T.StructField("publishGroupList", T.ArrayType(T.StructType([
        T.StructField("countryCode", T.StringType())]))),
    T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("internalCategories", T.ArrayType(T.StringType())),
])

COHORT_DEVICES = T.StructType([T.StructField("deviceId", T.StringType())])

DEVICE_CLUSTERS = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])

DWELL_STATE = T.StructType([
    T.StructField("article_id", T.StringType()),
    T.StructField("t_spent", T.MapType(T.StringType(), T.ArrayType(T.DoubleType()))),
])

SCORE_STATE = T.StructType([
    T.StructField("article_id", T.StringType()),
    T.StructField("t_spent", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("updated_at", T.TimestampType()),
])

VECTORS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("vector", T.ArrayType(T.DoubleType())),
])

STOPWORD_LIST = T.StructType([T.StructField("word", T.StringType())])

LEMMA_PAIRS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("lemma", T.StringType()),
])

SCHEMAS = {
    "view_batches": VIEW_BATCHES,
    "view_history": VIEW_HISTORY,
    "articles": ARTICLES,
    "cohort_devices": COHORT_DEVICES,
    "device_clusters": DEVICE_CLUSTERS,
    "dwell_state": DWELL_STATE,
    "score_state": SCORE_STATE,
    "device_vectors": VECTORS,
    "article_vectors": VECTORS,
    "stopword_list": STOPWORD_LIST,
    "lemma_pairs": LEMMA_PAIRS,
}
