"""Read and write CSV files with a header, preserving every value on a round trip."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from likemind.sources.records import read_records

_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark's default formats truncate timestamps to milliseconds.
_TIMESTAMP_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(frame: DataFrame, path: str) -> None:
    """Write ``frame`` as CSV, overwriting ``path``. NULL is written as an empty field and an empty string as ``""``."""
    frame.write.mode("overwrite").options(**_CSV_OPTIONS, **_TIMESTAMP_FORMATS).csv(
        path
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    *,
    multi_line: bool = False,
    **options: str
) -> DataFrame:
    """Read CSV files, matching columns to ``schema`` by position. Values of the wrong type become NULL.

    ``multi_line`` allows line breaks in quoted fields. Spark's multiline reader uses one task per file, so this mode
    uses :func:`likemind.sources.records.read_records` instead, which materializes and shuffles the text once.
    """
    # Spark reads any field equal to nullValue as NULL, quoted or not. A random sentinel value
    # ensures that only unquoted empty fields are treated as NULL.
    csv_options = _CSV_OPTIONS | {"nullValue": uuid.uuid4().hex} | options
    if not multi_line:
        return spark.read.schema(schema).options(**csv_options).csv(path)
    records = read_records(
        spark,
        path,
        csv_options.get("sep", ","),
        str(csv_options.pop("header")).lower() == "true",
    )
    text = (
        F.decode("record", csv_options["encoding"])
        if "encoding" in csv_options
        else F.col("record").cast("string")
    )
    schema_ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
    return records.select(
        F.from_csv(text, schema_ddl, csv_options).alias("row")
    ).select("row.*")
