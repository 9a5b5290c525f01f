"""Structured Streaming versions of the load and report jobs.

Every job here takes a streaming DataFrame of source rows (the shape of
``site_events`` or ``visitor_profiles``), starts one or more streaming
queries with a checkpoint under the given folder, and returns them. Each is
exactly-once across restarts from its checkpoint: either through Spark's
file sink, whose commit log lists only completed batches, or through
``foreachBatch`` writes keyed by the batch id that give the same table when
a batch is replayed.
"""
