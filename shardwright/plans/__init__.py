"""End-to-end batch jobs: each reads an input tree, writes an output tree and reports outcomes."""
