"""Structured Streaming jobs: ingestion, change feeds, scoring, accumulation.

Every job reads its source with ``readStream``, keeps progress in a
checkpoint folder, and writes through ``foreachBatch`` with writes that are
idempotent per micro-batch, so a restart that replays a batch cannot lose or
double-apply rows.
"""
