"""Ready-to-run jobs: each takes ``(spark, table_dir)`` and returns a DataFrame.

``table_dir`` is the folder holding the ``<table>.parquet`` inputs.
"""
