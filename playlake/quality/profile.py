"""Column profiling: null counts, cardinality, skew and value range, which the key checks do not cover."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from playlake.sources.literals import create_literal_df
from playlake.sources.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, columns


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return one row of statistics per string, numeric or timestamp column, in a single scan. All counts are exact.

    `top_value_rows` is the count of the most frequent value. `lowest` and `highest` are the min and max of the numeric
    value, the timestamp's epoch milliseconds, or the string length. Values are partially aggregated before the
    shuffle, so frequent values do not cause skew.
    """
    grouped_values = df.select(
        F.inline(F.array(*map(_to_typed_cell, df.schema)))
    ).groupBy("column_name", "text", "whole", "real")
    column_names_df = create_literal_df(
        df.sparkSession, [(name,) for name in df.columns], columns(column_name=TEXT)
    )
    measure = F.coalesce(F.length("text"), "whole", "real")
    count = F.col("count")
    return (
        column_names_df.unionByName(grouped_values.count(), allowMissingColumns=True)
        .groupBy(F.lit(table_name).alias("table_name"), "column_name")
        .agg(
            F.zeroifnull(F.sum(count)).alias("row_count"),
            F.zeroifnull(F.sum(F.when(measure.isNull(), count))).alias("null_count"),
            F.count(measure).alias("distinct_values"),
            F.zeroifnull(F.max(F.when(measure.isNotNull(), count))).alias(
                "top_value_rows"
            ),
            F.min(measure).alias("lowest"),
            F.max(measure).alias("highest"),
        )
    )


def _to_typed_cell(field: StructField) -> Column:
    """Build a struct of the column name and its value, stored in whichever of three typed fields is lossless."""
    value = (
        F.unix_millis(field.name) if field.dataType == TIMESTAMP else F.col(field.name)
    )
    target_type = field.dataType if field.dataType in (TEXT, DOUBLE) else LONG
    field_types = {"text": TEXT, "whole": LONG, "real": DOUBLE}
    typed_values = (
        (value if data_type == target_type else F.lit(None)).cast(data_type).alias(name)
        for name, data_type in field_types.items()
    )
    return F.struct(F.lit(field.name).alias("column_name"), *typed_values)
