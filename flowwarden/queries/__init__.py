"""Predefined queries over a folder of flow tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame; the tables are described in
:mod:`flowwarden.sources.tables`. Where a query has a plain SQL equivalent, it is in ``sql/<query>.sql``.
"""
