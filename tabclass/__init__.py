"""tabclass: supervised classification of labelled tables on Spark.

The library covers the whole lifecycle of a logistic-regression classifier over
tables of any size: reading and cleaning labelled rows, indexing labels,
assembling feature vectors, reproducible splits, fitting with MLlib, scoring
tables, JSON request logs and streams, evaluation, gating and model artifacts.

Sub-packages:

- ``sources``   reading tables, CSV files and uploads; model artifacts; work folders
- ``functions`` column expressions (hash buckets, JSON fields, linear scoring, text)
- ``operators`` DataFrame-to-DataFrame building blocks
- ``plans``     complete jobs over named tables, taking ``(spark, root)``
- ``streaming`` Structured Streaming jobs
- ``llm``       optional: preparing text corpora for training language models
"""

__version__ = "0.1.0"
