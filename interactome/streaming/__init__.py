"""Incremental jobs: results kept current as export files land, restart-safe by checkpoints."""
