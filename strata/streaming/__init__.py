"""Incremental pickup of landed files with Structured Streaming.

Progress lives in a checkpoint folder: a file the stream has processed is never read
again, a restart resumes where the last run stopped, and ``trigger(availableNow=True)``
processes whatever is new and stops, so a scheduled run costs nothing when nothing landed.
"""
