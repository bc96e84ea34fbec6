"""Reading file trees, record shards and manifests as DataFrames."""
