"""Structured Streaming jobs that maintain the rating and event tables continuously.

Every job reads its input as a file stream with a declared schema, keeps its
progress in a checkpoint folder, and writes through sinks that make a
restart neither lose nor repeat a micro-batch: Spark's exactly-once file
sink, or ``foreachBatch`` writes that overwrite a folder named after the
batch id (replaying a batch rewrites the same folder with the same rows).
"""
