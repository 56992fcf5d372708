"""Jobs: each reads the sources below a data folder and returns a result DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one parquet file
or folder per source (``subscribers.parquet`` and so on).
"""
