"""Structured Streaming jobs of the service.

Every job reads a table folder as a file stream with a declared schema and
handles each micro-batch in `foreachBatch`.  Outputs are tables written one
partition per micro-batch id, so a batch replayed after a failure overwrites
exactly what its first attempt wrote; together with the stream checkpoint this
makes every output exactly-once.  Aggregates are stored as mergeable partial
results and combined when read, so a row arriving late still counts.
"""
