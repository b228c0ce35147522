"""Rows in the declared form of an inventory table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentfold.schemas import TABLES


def conform(rows: DataFrame, table: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into those that fit ``table``, and those with a value that can't take its column's type.

    The first have the table's columns in declared order and type; missing ones are null. The others keep all their
    columns as they came, and ``bad_columns`` names the ones at fault. Every row is in one of the two. If all columns have
    their types already, there is nothing to reject, and the second is None.
    """
    types = {f.name.lower(): f.dataType for f in rows.schema.fields}
    casts, bad = [], []
    for f in TABLES[table].schema.fields:
        if f.name not in types:
            casts.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif types[f.name] == f.dataType:
            casts.append(F.col(f.name))
        else:
            value = F.col(f.name).try_cast(f.dataType)
            casts.append(value.alias(f.name))
            bad.append(F.when(F.col(f.name).isNotNull() & value.isNull(), F.lit(f.name)))
    if not bad:
        return rows.select(*casts), None
    marked = rows.withColumn("bad_columns", F.array_compact(F.array(*bad)))
    return marked.filter(F.size("bad_columns") == 0).select(*casts), marked.filter(F.size("bad_columns") > 0)
