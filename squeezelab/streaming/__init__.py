"""Incremental jobs: batch-by-batch upserts and the streaming weekly close, all restartable."""
