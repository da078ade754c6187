"""The CSV hand-off between the segmenting job and the warehouse.

Files are UTF-8 with one header row per file, in the dialect a warehouse bulk
loader reads: a null is an empty unquoted field, an empty string is ``""``,
quotes inside values are doubled, and values with separators or line breaks are
quoted.  Timestamps carry microseconds and an explicit UTC offset, and white
space is never trimmed, so reading the files back gives exactly the rows that
were written.

Reading applies the schema by position (header names are not trusted) and
fails on a malformed line instead of dropping it.  Reads are multi-line aware
because values may contain line breaks; each file is then read by one task, so
writers keep files moderate (one per task, or ``max_records_per_file``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voucherlens.sources.commits import latest_attempt_path, write_attempt

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Marks a quoted empty field while reading, so it is not mistaken for null.
_EMPTY_MARK = "\u0000"

_COMMON = {
    "header": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              max_records_per_file: int | None = None) -> None:
    """Write ``df`` as CSV files into the new folder ``path`` (it must not exist).

    ``single_file`` funnels the rows through one task to produce one file;
    keep it for small outputs that a person or a single-file loader needs.
    """
    out = df.repartition(1) if single_file else df
    writer = out.write.mode("errorifexists").options(**_COMMON)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.csv(path)


#: Rows per hand-off file: multi-line CSV files are read whole by one task,
#: so file size bounds the load's task size (about 150-250 MB of CSV).
HANDOFF_ROWS_PER_FILE = 2_000_000


def write_csv_version(df: DataFrame, path: str, single_file: bool = False,
                      max_records_per_file: int | None = HANDOFF_ROWS_PER_FILE) -> str:
    """Write ``df`` as the new current CSV output of ``path``; returns its folder.

    Each write is a new committed attempt (see
    :mod:`voucherlens.sources.commits`), so a rerun replaces the output for
    every reader without deleting the earlier files.  Unless ``single_file``
    is asked for, no file holds more than ``max_records_per_file`` rows.
    """
    out = df.repartition(1) if single_file else df
    options = dict(_COMMON)
    if max_records_per_file and not single_file:
        options["maxRecordsPerFile"] = str(max_records_per_file)
    write_attempt(out, path, 0, fmt="csv", options=options)
    return latest_attempt_path(df.sparkSession, path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files written by :func:`write_csv`, typing columns by position."""
    df = (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("enforceSchema", "true")
        .option("multiLine", "true")
        .option("emptyValue", _EMPTY_MARK)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    strings = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[
        F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) if c in strings
        else F.col(c)
        for c in df.columns
    ])
