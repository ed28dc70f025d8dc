"""Build small DataFrames from literal summary values, such as one row per table or partition."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from literals in the query plan. Unlike `createDataFrame`, this starts no Python worker."""
    structs = [
        F.struct(
            *(
                F.lit(value).cast(field.dataType).alias(field.name)
                for value, field in zip(row, schema)
            )
        )
        for row in rows
    ]
    single_row_df = spark.range(1, numPartitions=1)
    df = single_row_df.select(F.inline(F.array(*structs).cast(ArrayType(schema))))
    return df if structs else df.filter(F.lit(False))


def create_json_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Like `create_literal_df`, but serialize all rows into a single JSON literal.

    Suitable for up to a few thousand rows of numbers, strings and lists.
    """
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )
