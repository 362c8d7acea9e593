"""Named jobs. Each takes ``(spark, tables_dir)``, reads the stored tables
below ``tables_dir`` (one Parquet dataset per table) and returns a DataFrame."""
