"""sparkmarts: warehouse modelling for an online shop on Apache Spark.

Raw Parquet sources become typed staging views and dimensional marts; change
logs become current state in batch or as a stream; incremental tables load by
high-water mark and merge by key; type 2 history is kept from periodic
extracts; metrics, reports and data-quality assertions run as ordinary
DataFrame plans.
"""
