"""Embed small Python collections in a query as literals, sent to the JVM in one call and without Python workers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def constant_array(values: Iterable[object], element_type: DataType) -> Column:
    return F.from_json(F.lit(json.dumps(list(values))), ArrayType(element_type))


def constant_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType
) -> DataFrame:
    records = (dict(zip(schema.fieldNames(), row)) for row in rows)
    return spark.range(1, numPartitions=1).select(
        F.inline(constant_array(records, schema))
    )
