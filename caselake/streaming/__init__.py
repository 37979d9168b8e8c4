"""Structured Streaming jobs that incrementally update stored tables.

Each job is called as ``job(spark, source, target, pace)`` and returns its stored table once the
stream stops. By default it stops after processing all available data; rerunning it with the same
``target`` resumes from the checkpoint. No job uses a watermark, because casework can be entered
months late and must still be counted.
"""
