"""Structured Streaming versions of the event pipeline and the log error windows.

Streams read a folder of Parquet files with a declared schema, keep their progress in a
checkpoint under the session's shared checkpoint folder, and can be stopped and restarted
without losing or double-counting rows.
"""
