"""Structured Streaming jobs: ingest, warehouse refresh and season trends.

Every stream processes micro-batches with ``foreachBatch`` and writes each
batch's contribution to a folder named by its batch id, replacing whatever
an earlier attempt of the same batch left.  Together with the stream's
checkpoint (which records the input of every batch before it runs) a
restarted query neither loses nor double counts input.  Results are read by
aggregating those per-batch folders, so no step rewrites the whole state.
"""
