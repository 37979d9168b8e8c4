"""Spark jobs for human-services casework: reports, dashboards, intake, maintenance and analysis.

``schema`` defines the tables and their constraints. ``functions`` contains column expressions,
``operators`` reusable DataFrame transformations and ``sources`` all I/O. The jobs themselves
are in ``plans`` (batch) and ``streaming``; each is called as ``job(spark, source)``.
"""
