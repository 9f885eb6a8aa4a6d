"""Structured Streaming versions of the counting, filing and windowing jobs.

Each ``start_*`` function takes a folder that receives new Parquet files, a
checkpoint folder and an output folder, and returns the started queries.
Progress and operator state live in the checkpoint, so a query stopped at any
point (or whose executors were lost) resumes where it left off: counts are
neither lost nor doubled, and sinks are written once per micro-batch.
"""
