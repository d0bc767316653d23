"""Structured Streaming jobs for ingestion and incremental scoring.

Each job returns a ``DataStreamWriter`` that keeps its checkpoint and output tables in one folder.
:func:`roughselect.streaming.running.run_available_now` runs it over the available files.
Running it again later, or after a failure, resumes from the checkpoint.
"""
