"""dwelltide: reader segmentation and dwell-time scoring for a news app, on Spark.

The package turns raw and processed engagement logs into dwell tables, keeps the
views where a reader stayed unusually long, prepares article text, groups readers
by topic with MLlib's online LDA, keeps topic ids stable between retrainings and
maintains a mean-dwell score per (article, reader cluster), in batch or as a stream.

Sub-packages:

* ``functions`` -- column expressions (keys, hashes, epochs, parsing, vectors, text).
* ``sources``   -- declared schemas, table readers and snapshot writers.
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``plans``     -- the jobs and named reports, each a function of (spark, root).
* ``streaming`` -- Structured Streaming form of the scoring job.
"""

__version__ = "0.1.0"
