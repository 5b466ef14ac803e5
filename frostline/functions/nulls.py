"""NULL-propagating least and greatest.

Spark's ``least`` and ``greatest`` skip NULL operands. The spoilage formulas need the opposite: an
unknown operand must make the result unknown, otherwise an unknown shelf life would read as
100 % spoiled.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _any_null(cols):
    return reduce(lambda a, b: a | b, [c.isNull() for c in cols])


def strict_least(*cols: Column) -> Column:
    """``least`` that returns NULL when any operand is NULL."""
    return F.when(_any_null(cols), F.lit(None).cast("double")).otherwise(F.least(*cols))


def strict_greatest(*cols: Column) -> Column:
    """``greatest`` that returns NULL when any operand is NULL."""
    return F.when(_any_null(cols), F.lit(None).cast("double")).otherwise(F.greatest(*cols))
