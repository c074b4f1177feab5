"""Jobs: each reads the tables it needs from a folder and returns its result.

Every job function takes ``(spark, folder)``, where ``folder`` holds one
Parquet dataset per table (``<folder>/answer_log.parquet`` and so on).
"""
