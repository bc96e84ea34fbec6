"""Structured Streaming versions of the batch jobs, for continuously arriving files.

No job uses a watermark: late files are never dropped, and duplicates are counted only once.
"""
