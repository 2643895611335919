"""End-to-end jobs over the tables of a data folder.

Every job takes ``(spark, folder)`` and returns a DataFrame, reading only
the tables it needs from ``folder``.
"""
