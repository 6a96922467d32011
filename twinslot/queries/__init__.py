"""Predefined queries, each taking a Spark session and an input folder.

They apply the library to the finance tables using the nightly run settings in
:mod:`twinslot.queries.night`. Queries that run a job use a new store under
``spark.checkpoint.dir`` and never modify the inputs.
"""
