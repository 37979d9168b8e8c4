"""Batch jobs, organized by domain.

Every job is a function of ``(spark, source)`` that returns a DataFrame. ``source`` is a directory
of Parquet tables or a mapping from table name to DataFrame. A job that writes also takes a
``target`` directory, which it publishes to as a :class:`caselake.sources.store.TableStore`.
"""
