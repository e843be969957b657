"""Sinks for exports: JSON records and CSV files that other tools can read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType


def finite_only(df: DataFrame) -> DataFrame:
    """NaN and +/-infinity in double columns become null."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(~F.isnan(c) & ~c.isin(float("inf"), float("-inf")), c)
        out.append(c.alias(f.name))
    return df.select(*out)


def export_json(df: DataFrame, path: str) -> None:
    """One JSON object per row; nulls written explicitly, non-finite numbers as null."""
    finite_only(df).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line; null is an empty unquoted field; text with a comma, quote or line
    break is quoted, inner quotes doubled (RFC 4180)."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
        .option("multiLine", True).csv(path)
    )
