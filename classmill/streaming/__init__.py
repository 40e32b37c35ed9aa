"""Structured Streaming jobs that incrementally update result tables as files are added to the input tables.

Each job processes the files added since its last run with the same `out_dir` and returns its result table. If
`every_seconds` is set, it keeps running and polls at that interval. `files_per_batch` limits the micro-batch size.
"""
