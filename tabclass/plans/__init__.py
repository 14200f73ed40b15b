"""Complete jobs over the named tables of a data folder.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
``<table>.parquet`` files, and returns a DataFrame. Jobs that write (models,
curated tables, quarantines) write under the session's shared work folder.
"""
