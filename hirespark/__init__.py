"""hirespark: validated HR data ingestion and workforce analytics on Apache Spark.

The package loads headerless CSV landing files and JSON insert batches against
declarative table contracts, quarantines bad rows with reason codes, enforces
keys and constraints as distributed DataFrame operations, backs tables up to
Avro and restores them, and reports hires per quarter and the departments that
hire above a year's mean.

Layout:
  contracts   table contracts (columns, types, keys, parents)
  functions   column expressions: hire-time parsing, CSV fields, JSON types
  operators   DataFrame-to-DataFrame building blocks: joins, ids, constraints
  sources     readers and writers: tables, landing lines, batches, snapshots
  plans       end-to-end jobs: reports, loads, ingest, backup and restore
  streaming   Structured Streaming versions of the ingest and report jobs
  jobs        one function per named job, taking (spark, data_root)
"""

__version__ = "0.1.0"
