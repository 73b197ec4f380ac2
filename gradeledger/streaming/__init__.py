"""Structured Streaming jobs that keep warehouse tables up to date as files land.

Each `*_job` function takes `(spark, input_dir, warehouse_dir)` and returns a `StreamJob`, ready to watch a
landing folder; `input_dir` supplies the calendar or the seed tables, if the job needs them. Each
`stream_*` function backfills such a job from the input tables and returns the resulting table.
"""
