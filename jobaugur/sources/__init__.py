"""Data I/O: schemas, telemetry directories, CSV import and export, and updatable Parquet tables."""
