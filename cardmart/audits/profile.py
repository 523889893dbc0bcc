"""Column profiling: data dictionary statistics computed from the warehouse tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType, StructField

from cardmart.functions.rows import struct_array
from cardmart.model import TABLES, Star
from cardmart.operators.joins import union_by_name


def profile_warehouse(star: Star) -> DataFrame:
    """Run ``profile_table`` on all five tables and union the results, labeled by ``table_name``."""
    return union_by_name(
        profile_table(star[table]).select(
            F.lit(star.name_of(table)).alias("table_name"), "*"
        )
        for table in TABLES
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Compute each column's row, null and exact distinct counts, and min, max and mode as strings.

    Ties for the mode resolve to the lowest value. The table is scanned once: each value is encoded
    as an order-preserving integer or string, then unpivoted and counted.
    """
    fields = df.schema.fields
    encoded_values = struct_array(
        {"place": F.lit(index), **_encode_value(field)}
        for index, field in enumerate(fields)
    )
    value_counts = (
        df.select(F.inline(encoded_values)).groupBy("place", "number", "text").count()
    )
    column_indexes = df.sparkSession.range(len(fields), numPartitions=1).toDF("place")

    is_not_null = F.isnotnull("number") | F.isnotnull("text")
    value = F.when(is_not_null, F.struct("number", "text"))
    frequency = F.col("count")
    stats = (
        union_by_name([value_counts, column_indexes])
        .groupBy("place")
        .agg(
            F.zeroifnull(F.sum(frequency)).alias("n_rows"),
            F.zeroifnull(F.sum(F.when(~is_not_null, frequency))).alias("n_null"),
            F.count(value).alias("n_distinct"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.min(F.when(is_not_null, F.struct(-frequency, "number", "text"))).alias(
                "top_value"
            ),
            F.zeroifnull(F.max(F.when(is_not_null, frequency))).alias("top_count"),
        )
    )

    def decode_stat(name: str) -> Column:
        candidates = enumerate(_decode_value(F.col(name), field) for field in fields)
        return F.coalesce(
            *(F.when(F.col("place") == index, text) for index, text in candidates)
        )

    decoded = {
        name: decode_stat(name) for name in ("min_value", "max_value", "top_value")
    }
    profile = stats.withColumns(decoded).withColumn(
        "place", F.lit(df.columns)[F.col("place")]
    )
    return profile.withColumnRenamed("place", "column_name")


def _encode_value(field: StructField) -> dict[str, Column]:
    number, text = F.col(field.name), F.lit(None)
    if isinstance(field.dataType, StringType):
        number, text = text, number
    elif isinstance(field.dataType, DateType):
        number = F.unix_date(number)
    elif isinstance(field.dataType, DecimalType):
        number *= 10**field.dataType.scale
    return {"number": number.cast("bigint"), "text": text.cast("string")}


def _decode_value(value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return value["text"]
    number = value["number"]
    if isinstance(field.dataType, DateType):
        number = F.date_from_unix_date(number.try_cast("int"))
    elif isinstance(field.dataType, DecimalType):
        number = (number.cast("decimal(19,0)") / 10**field.dataType.scale).try_cast(
            field.dataType
        )
    return number.cast("string")
