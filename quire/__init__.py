"""quire: a Spark-native engine for whole corpora of paged documents.

A corpus is held as DataFrames with one row per page. Every operator is a
function from DataFrame to DataFrame built from Spark's own column
expressions, so Catalyst can push filters to the scan, prune columns and
pipeline row-local work into single stages; only per-document steps
(concatenation, ordering, folding) shuffle, and they shuffle on the
document key.
"""

__version__ = "0.1.0"
