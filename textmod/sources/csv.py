"""Headed CSV interchange for labelled datasets.

Fields holding a separator, a double quote or a line break are quoted, quotes
are doubled, whitespace is never trimmed, null is an empty unquoted field and
the empty string is "".  Records may span lines, so the reader runs in
multi-line mode; such files cannot be split, which is why writers produce a
folder of many part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# Marks a quoted empty field ("") while reading, so that it is told apart
# from an unquoted empty field (null); it is replaced by "" right after.
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read headed CSV; quoted fields may span lines.

    With ``schema`` the types are fixed up front; without it they are inferred
    from the data, which costs an extra pass over the files.  An unquoted empty
    field reads as null and a quoted empty field ("") as the empty string.
    """
    opts = dict(CSV_OPTIONS)
    opts["emptyValue"] = _EMPTY_MARK
    reader = spark.read.options(**opts).option("multiLine", "true").option("mode", "FAILFAST")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write a folder of headed CSV part files (a header line in every file, no index column).

    With ``partition_by`` each value gets its own sub-folder (``name=value``).
    """
    writer = df.write.options(**CSV_OPTIONS).option("quoteAll", "false").mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
