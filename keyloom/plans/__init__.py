"""Named jobs over a folder of log and side tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` reading the
tables it needs from ``data_dir`` (``topic_records.parquet``,
``game_facts.parquet``, ``courses.parquet``, ``gateway_requests.parquet``,
``consumer_offsets.parquet``).  Jobs that write stores or topic folders do
so under a fresh run folder below ``spark.checkpoint.dir`` and return a
DataFrame reading the written result.
"""
