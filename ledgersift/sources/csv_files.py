"""Read and write CSV in the standard dialect (quotes doubled, no trimming) so values round-trip.

The only exception is the empty string, which reads back as null.
"""

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped when adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# An explicit line separator preserves carriage returns inside values.
LINE_END = "\n"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files. Sort order is preserved across the part files."""
    df.write.options(**CSV_OPTIONS).csv(path, mode="overwrite", lineSep=LINE_END)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read ``write_csv`` output, failing on a header or value that does not match ``schema``."""
    return spark.read.options(**CSV_OPTIONS).csv(
        path,
        schema,
        multiLine=True,
        lineSep=LINE_END,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read external CSV files as string columns named by their header.

    A record with more or fewer fields than the header fails the read, as its columns may be
    misaligned. Multiline files are not splittable, so pass ``multiline=False`` for very large
    files that hold one record per line.
    """
    reader = spark.read.options(**CSV_OPTIONS, columnPruning="false")
    return reader.csv(path, multiLine=multiline, enforceSchema=False, mode="FAILFAST")
