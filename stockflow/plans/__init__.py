"""Named jobs over a folder of stored tables: each is ``fn(spark, base_dir) -> DataFrame``."""
