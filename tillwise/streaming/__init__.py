"""Structured Streaming jobs that incrementally update tables and models.

Each job has a class whose ``start`` accepts any streaming DataFrame and trigger, and an entry point taking
``(spark, data_dir)`` that streams the files in a data directory, blocks until they are processed and returns the
result. Rerunning with the same ``out_dir`` processes only new files.

Late and duplicate rows can affect results however old they are, so no job uses a watermark or drops late data.
"""
