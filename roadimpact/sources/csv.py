"""CSV with a header row, written and read back exactly.

Spark's CSV defaults trim surrounding spaces on write, write timestamps with
millisecond precision and escape quotes with a backslash.  These options keep
text byte for byte (quotes doubled as in RFC 4180, spaces kept, embedded line
breaks allowed), keep null apart from the empty string and timestamps to the
microsecond, so a table read back with its schema equals the one written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": _TS_FORMAT,
    "timestampFormat": _TS_FORMAT,
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}

# A null is written as an empty unquoted field and an empty string as "".  The
# reader turns an unquoted empty field into its nullValue and a quoted one into
# its emptyValue, then maps text equal to nullValue to null; a NUL character
# as the reader's nullValue therefore keeps the two apart.
_WRITE_ONLY = {"nullValue": "", "emptyValue": '""'}
_READ_ONLY = {"nullValue": "\u0000", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST",
              "enforceSchema": "false"}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header, replacing ``path``.

    ``single_file`` gives one part file (one writer task); keep it for small
    outputs that a person or another tool reads.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).options(**_WRITE_ONLY).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder (or glob of part files) written by ``write_csv``."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).options(**_READ_ONLY).csv(path)
