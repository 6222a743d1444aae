"""Jobs and named reports. Each report is a function of (spark, root) where
``root`` is the folder that holds the tables as ``<name>.parquet``."""
