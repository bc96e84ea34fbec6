"""Operators that prepare text for language-model training: scan, clean, deduplicate and tokenize.

The rest of the library does not depend on this package.
"""
