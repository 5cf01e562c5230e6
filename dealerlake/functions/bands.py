"""Banding of amounts and counts into labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealerlake.config import (PRICE_CLASS_OTHER, PRICE_CLASSES,
                               SERVICE_PRIORITIES, SERVICE_PRIORITY_OTHER)
from dealerlake.functions.text import _col


def price_class(price: Column | str,
                classes=PRICE_CLASSES, other: str = PRICE_CLASS_OTHER) -> Column:
    """Band a price by inclusive (label, low, high) ranges; else `other`."""
    price = _col(price)
    expr = None
    for label, low, high in classes:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (price >= F.lit(low))
        if high is not None:
            cond = cond & (price <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def service_priority(visits: Column | str,
                     bands=SERVICE_PRIORITIES, other: str = SERVICE_PRIORITY_OTHER) -> Column:
    """Band a visit count: the first (label, fewest) whose bound it reaches."""
    visits = _col(visits)
    expr = None
    for label, fewest in bands:
        cond = visits >= F.lit(fewest)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))
