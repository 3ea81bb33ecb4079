"""The medical-bill import and its reports, composed from the generic operators.

Every public job takes ``(spark, data_dir)`` plus keyword parameters, reads the
tables it needs from ``data_dir`` with explicit schemas and returns a DataFrame.
"""
