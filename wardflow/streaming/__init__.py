"""Structured Streaming jobs that apply the batch jobs' rules incrementally.

Late data is never dropped, so no stream uses a watermark. Row-level state is mostly kept in warehouse tables, and each
micro-batch reads only the key range it needs. Every entry point resumes from its checkpoint and returns its output
table when the query terminates. Each micro-batch uses the current snapshot of its lookup tables, and earlier results
are not recomputed when those tables change. The jobs in `purchasing` and `registration` are the exception: they also
read those tables as streams and update earlier results.
"""
