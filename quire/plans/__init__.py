"""Jobs over a folder of corpus tables: each takes (spark, root) and returns a DataFrame.

The ``run_*`` functions of the same modules also write their outputs
(tables, side outputs, audits) to folders given by the caller.
"""
