"""End-to-end jobs: each reads a folder of fleet tables and returns a DataFrame.

``analyses`` holds the read-only reports, ``jobs`` the ones that also write
tables (curation, exports, risk and KPI tables, the scheduled report run).
Every job takes ``(spark, data_dir)`` where ``data_dir`` holds
``wagons/routes/trips/cargo/maintenance.parquet``.
"""
