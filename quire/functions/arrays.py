"""Generating rows from computed arrays without evaluating the array twice.

For an inner generator (``explode``, ``posexplode``, ``inline``) Spark infers
the filter ``size(array) > 0`` and pushes it below the projection that
computes the array, substituting the expression. A decoded page array, a
regex match list or a parsed JSON document is then computed once in the
filter and again for the rows, and the filter can sink below a repartition
into the scan task. The outer generators infer no filter; the helpers below
use them and drop the single padding row of an empty or null array
afterwards, which is a test on a plain column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_rows(df: DataFrame, keep: list, array: Column | str, alias: str, position: str | None = None) -> DataFrame:
    """One row per element of ``array`` with the ``keep`` columns.

    ``alias`` names the element; ``position`` (optional) names its 0-based
    index. Null and empty arrays give no row, as with ``explode``.
    """
    pos = position or "_pos"
    out = df.select(*keep, F.posexplode_outer(array).alias(pos, alias)).filter(F.col(pos).isNotNull())
    return out if position else out.drop(pos)
