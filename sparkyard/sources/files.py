"""CSV files written and read by Spark's own CSV source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Writer settings that keep every text value intact: quotes doubled inside
# quoted fields, spaces kept, NULL and empty text both written as nothing.
CSV_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "quoteAll": "false",
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                     "emptyValue": "", "nullValue": "", "lineSep": "\n"}
CSV_READ_OPTIONS = {"header": "true", "inferSchema": "true", "multiLine": "true",
                    "quote": '"', "escape": '"', "mode": "FAILFAST", "enforceSchema": "false"}


def encode_structs(df: DataFrame) -> DataFrame:
    """Struct, array and map columns as JSON text, so they fit a CSV cell."""
    cols = [F.to_json(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    encode_structs(df).write.options(**CSV_WRITE_OPTIONS).mode("errorifexists").csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header names and inferred types; multi-line quoted fields allowed.
    Integers are widened to bigint, inferred dates and timestamps kept as text."""
    df = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.IntegerType):
            cols.append(F.col(f.name).cast("bigint").alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.date_format(f.name, "yyyy-MM-dd").alias(f.name))
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.date_format(f.name, "yyyy-MM-dd HH:mm:ss").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def physical_line_counts(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, lines`` for every file below ``path``."""
    return (spark.read.text(path).groupBy(F.col("_metadata.file_path").alias("file_path"))
            .agg(F.count(F.lit(1)).alias("lines")))
