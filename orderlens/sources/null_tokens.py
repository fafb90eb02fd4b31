"""Map missing-value tokens of raw text to NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from orderlens.schema import NULL_TOKENS


def null_tokens(df: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Exact token matches in string columns and NaN in floating columns become NULL.

    Matching is exact: case and white space matter, so ``' NA'`` and ``na`` stay.
    The default list includes ``NA``; pass a shorter list where ``NA`` is a real code.
    """
    tokens = list(tokens)
    repl = {}
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            repl[f.name] = F.when(~c.isin(tokens), c)
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            repl[f.name] = F.when(~F.isnan(c), c)
    return df.withColumns(repl)
