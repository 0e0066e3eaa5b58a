"""Jobs: each reads a folder of tables and returns the result DataFrame.

A job takes ``(spark, data_dir)``, where ``data_dir`` holds
``instruments.parquet``, ``daily_bars.parquet``, ``kline_responses.parquet``
and ``exchange_info.parquet``.
"""
