"""Structured Streaming jobs that share their logic with the batch jobs.

Each `start_*` function takes a streaming DataFrame and returns the running query. With an
`interval` the query runs until stopped; without one it processes the available input and
terminates. When restarted on the same path, it resumes from its checkpoint with exactly-once
semantics. The `stream_*` functions take a session and a data directory, process the available
input once and return the output table.
"""
