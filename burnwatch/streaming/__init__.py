"""Structured Streaming jobs over the survey-answer topic.

The topic is read with ``readStream``; in production the source is the broker's connector
with a per-trigger limit, here and in tests it is a folder of topic files (the file source
with ``maxFilesPerTrigger``). Progress lives in the query checkpoint, and every sink is
either Spark's exactly-once file sink or a ``foreachBatch`` writer that overwrites the
output of its batch id, so a replayed micro-batch never duplicates rows.
"""
