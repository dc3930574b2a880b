"""Let-binding helper for reusing a subexpression in a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once no matter how often it is referenced."""
    return F.transform(F.array(value), lambda x: body(x))[0]
