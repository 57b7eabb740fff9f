"""End-to-end jobs: each reads a data folder and runs one workload.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the trip feed
tables (``trip_records``, ``trip_records_prior``), the zone lookup
(``taxi_zones``) and the ingest inbox (``ingest_requests``) as Parquet. Jobs
that write tables put them under the session's shared folder.
"""
