"""Named jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding one Parquet dataset per feed, named
``<feed>.parquet``.  Jobs with parameters (a date, a keyword, a cutoff)
take them as keyword arguments with defaults derived from the data.
"""
