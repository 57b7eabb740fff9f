"""farebox: a Spark-native lake for metered taxi trips.

Monthly trip files are landed in a raw zone, curated by eight validity rules into
a date-partitioned table, enriched with zone data, summarised by dashboard
reports, and used to train and apply fare, duration and pickup-zone models.

Layout:
    functions/  column expressions shared by every job (time, money, rules)
    sources/    raw zone, file layouts, ingest messages and table I/O
    operators/  DataFrame -> DataFrame transforms (curation, zones, reports, quality)
    models/     MLlib pipelines for the three models and their scoring
    streaming/  Structured Streaming versions of ingest and running reports
    plans/      end-to-end jobs that read a data folder and run one workload
"""

__version__ = "0.1.0"
