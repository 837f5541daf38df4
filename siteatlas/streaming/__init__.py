"""Results maintained incrementally with Structured Streaming.

Each `maintain_*` function starts a query that stores its checkpoint and result table under one location, and the
matching `read_*` function returns the current result. Readings can arrive weeks late and must still be included,
so no query uses a watermark.
"""
