"""Read raw landed JSON: one object per record, or one JSON array of records per line or file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# JSON keeps timestamps to the microsecond (Spark's default format stops at milliseconds).
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def read_landed_json(
    spark: SparkSession, paths: str | list[str], schema: StructType, multiline: bool = False
) -> DataFrame:
    """Landed JSON records with a declared schema.

    A top-level array is split into one row per element.  ``multiline``
    reads pretty-printed files (each file is then one document).  When the
    schema has a ``source_file`` column and a record does not carry one, the
    path of the file it came from is used.
    """
    reader = spark.read.schema(schema).options(**JSON_OPTIONS)
    if multiline:
        reader = reader.option("multiLine", "true")
    df = reader.json(paths)
    if "source_file" in schema.fieldNames():
        df = df.withColumn("source_file", F.coalesce(F.col("source_file"), F.col("_metadata.file_path")))
    return df
