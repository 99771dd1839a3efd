"""wordcell: text, document and wide-column data jobs as Spark DataFrame operations.

Operators are plain functions that take and return DataFrames, so they chain with
``DataFrame.transform`` and run unchanged on a laptop or a large cluster.

Layout:

* ``functions``  column expressions: tokens, attribute parsing, byte codecs, case, sums
* ``operators``  DataFrame transformations built from those expressions
* ``sources``    readers and writers for text, document and cell datasets
* ``plans``      named queries and end-to-end jobs over a folder of tables
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
