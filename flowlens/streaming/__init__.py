"""Structured Streaming versions of the quality, flow and scoring queries.

Sources are file streams over a table folder; sinks are either Spark's
exactly-once file sink (append-only outputs) or ``foreachBatch`` writers that
store each micro-batch's output under its batch id, overwriting on replay.
Progress and operator state live in a checkpoint folder, so a query stopped
at any point resumes without losing or repeating rows.
"""
