"""Structured Streaming jobs over incoming edge files and the change feed.

Each job is a class that maintains versioned tables under one folder. Its ``apply(df, batch)``
reads their state from before the batch and commits the batch's version, so replaying a batch
after a failure is idempotent. ``feed.follow`` connects a job to a stream.

Jobs never drop late events, which is why state is stored in tables rather than bounded by a
watermark.
"""
