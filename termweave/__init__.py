"""termweave: keyword indexing of text collections on Apache Spark.

Documents arrive as uploaded files and gzipped tar archives, or as JSON records
of a Kafka-style document log. The library tokenizes them with built-in Spark
expressions, keeps an inverted index (postings) and corpus-wide term totals,
answers term searches and top-N requests, and reads and writes the keyed JSON
result logs that a serving layer consumes. Every operation is a DataFrame
transformation, usable in batch jobs and in Structured Streaming queries.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

# The few functions that run in Python on executors (archive expansion, the
# numbering and forward-fill passes, the frequent-word summary) are shipped by
# value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
