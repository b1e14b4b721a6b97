"""Structured Streaming jobs. Each maintains a Parquet table and resumes from its checkpoint on restart."""
