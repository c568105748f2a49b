"""Batch jobs over a retail chain's tables, composed from the operators and models.

Every job is a function ``(spark, source, *, options) -> DataFrame``. ``source`` is a directory of
Parquet tables or a ``catalog.schema``. Where supported, ``table`` overrides the default sales table
(``sales_ledger``), and ``output`` is the directory for the job's output tables.
"""
