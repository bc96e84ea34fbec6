"""Sinks for files, shards and manifests that are safe to retry and rerun.

Sinks write eagerly. Each returns its input rows as a materialized table without the binary
payload, so actions on the result never trigger another write.
"""
