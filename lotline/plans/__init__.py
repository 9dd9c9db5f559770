"""Batch jobs on the housing tables.

Every job is a function ``job(spark, source, ...) -> DataFrame``. ``source`` is a directory of Parquet
tables or a :class:`lotline.sources.database.Database`. Jobs that write tables or models also take
an ``output`` directory, which defaults to the session's scratch space.
"""
