"""Writing tables to partitioned Parquet, CSV and JSON folders and reading them back
with a declared schema.

The options make text formats round-trip exactly: nulls stay distinct from empty
strings, leading and trailing spaces are kept, quotes and line breaks survive,
timestamps keep microseconds and decimals are written as plain text.

CSV writes null as an empty field and the empty string as ``""``.  The reader would
turn both into null, so it reads a quoted empty field as a NUL character and the
declared string columns map that back to the empty string.  Values that start with a NUL
character themselves are written with one more, which reading takes off again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

FORMATS = ("parquet", "csv", "json")

_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_EMPTY_MARK = "\u0000"

# Rows per output file: keeps files of a large partition value numerous enough for
# a parallel read even where a format is read whole per file (multi-line CSV).
MAX_RECORDS_PER_FILE = 2_000_000

_CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": _TS,
    "timestampFormat": _TS,
}
_JSON_COMMON = {"timestampNTZFormat": _TS, "timestampFormat": _TS}

WRITE_OPTIONS = {"csv": _CSV_COMMON, "json": _JSON_COMMON, "parquet": {}}
READ_OPTIONS = {
    "csv": {**_CSV_COMMON, "multiLine": "true", "emptyValue": _EMPTY_MARK, "mode": "FAILFAST"},
    "json": {**_JSON_COMMON, "mode": "FAILFAST"},
    "parquet": {},
}


def write_partitioned(df: DataFrame, path: str, fmt: str, partition_by: list[str]) -> None:
    """Write ``df`` to a new folder, one sub-folder per value of ``partition_by``.

    Rows are first brought together by the partition columns, and adaptive execution
    splits large values over several tasks: the number of files follows the size of the
    data, not the number of tasks that read it.
    """
    if fmt == "csv":
        marked = {f.name: F.when(F.col(f.name).startswith(_EMPTY_MARK),
                                 F.concat(F.lit(_EMPTY_MARK), f.name)).otherwise(F.col(f.name))
                  for f in df.schema if isinstance(f.dataType, StringType) and f.name not in partition_by}
        df = df.withColumns(marked) if marked else df
    (df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by)
       .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
       .options(**WRITE_OPTIONS[fmt]).format(fmt).save(path))


def read_declared(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_partitioned` with ``schema``, no inference.

    Partition folder names are not part of the declared schema and are dropped.
    Malformed records fail the read instead of turning into nulls.
    """
    df = (spark.read.format(fmt).schema(schema).options(**READ_OPTIONS[fmt])
               .option("basePath", path).load(path))
    columns = []
    for f in schema.fields:
        c = F.col(f.name)
        if fmt == "csv" and isinstance(f.dataType, StringType):
            c = F.when(c.startswith(_EMPTY_MARK), F.substring(c, 2, 2 ** 31 - 1)).otherwise(c).alias(f.name)
        columns.append(c)
    return df.select(*columns)
