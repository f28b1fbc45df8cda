"""Structured Streaming jobs that incrementally update stored tables as billing data arrives.

Billing lines can arrive many months late and none may be dropped, so the jobs use no
watermark. The queries are also stateless: each micro-batch is merged into the affected
partitions of the stored tables. Each query function starts a ``StreamingQuery``; each
``stream_*`` job runs one over all available files and returns the resulting table. Rerunning
a job with the same output processes only new files.
"""
