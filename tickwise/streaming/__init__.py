"""Streaming jobs: ``foreachBatch`` handlers with durable per-batch state, and topic replay."""
