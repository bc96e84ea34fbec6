"""Byte-level helpers for a single file or record. They run only inside Spark tasks."""
