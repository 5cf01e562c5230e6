"""Customer name classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealerlake.config import CORPORATE_KEYWORDS
from dealerlake.functions.text import _col, split_words


def customer_type(name: Column | str,
                  keywords: tuple[str, ...] = CORPORATE_KEYWORDS) -> Column:
    """'UNKNOWN' for a null name, 'CORPORATE' when any white-space separated
    word of the upper-cased name equals a legal-form keyword, else
    'INDIVIDUAL' (empty names too). 'PT.' is not the word 'PT'."""
    name = _col(name)
    words = split_words(F.upper(name))
    forms = F.array(*[F.lit(k.upper()) for k in keywords])
    return (F.when(name.isNull(), F.lit("UNKNOWN"))
            .when(F.arrays_overlap(words, forms), F.lit("CORPORATE"))
            .otherwise(F.lit("INDIVIDUAL")))
