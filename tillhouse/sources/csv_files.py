"""Write CSV files and read them as typed rows or numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tillhouse.functions.sql_text import quote_name
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.scratch import checkpoint

FILE_BYTES = "spark.tillhouse.csv.fileBytes"
_DEFAULT_FILE_BYTES = 32 * 2**20
# Estimated size of a number, date or timestamp serialized as text.
_VALUE_BYTES = 16

# RFC 4180 with a header line: embedded quotes are doubled and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read trusted CSV files with arbitrary columns, failing fast on a header mismatch or malformed value.

    Without a schema, one is inferred from all rows, and integer columns are widened to ``bigint``
    so that sums and products do not overflow. For deliveries that may contain bad records,
    use :func:`read_lines` and :mod:`tillhouse.operators.delivery`.

    With ``multi_line``, quoted values may contain line breaks. Each file is then read by a single task.
    """
    reader = spark.read.options(
        mode="FAILFAST", enforceSchema=False, multiLine=multi_line, **_CSV_OPTIONS
    )
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.option("inferSchema", True).csv(path)
    int_columns = [field.name for field in df.schema if field.dataType == IntegerType()]
    return df.withColumns(
        {name: F.col(f"`{name}`").cast("bigint") for name in int_columns}
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of the first file."""
    return spark.read.options(**_CSV_OPTIONS).csv(path).columns


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory as CSV files that :func:`read_csv` can read back with ``multi_line``.

    Multi-line CSV files are not splittable, so each is kept near or below ``spark.tillhouse.csv.fileBytes``.
    This requires an extra pass over the string and binary columns to estimate the average record size.
    """
    value_sizes = [
        (
            F.coalesce(F.octet_length(quote_name(name)), F.lit(0))
            if dtype in ("string", "binary")
            else _VALUE_BYTES
        )
        for name, dtype in df.dtypes
    ]
    avg_record_bytes = (
        df.agg(F.avg(sum(value_sizes, F.lit(len(value_sizes))))).first()[0] or 1
    )
    target_file_bytes = int(
        df.sparkSession.conf.get(FILE_BYTES, str(_DEFAULT_FILE_BYTES))
    )
    df.write.options(
        maxRecordsPerFile=max(1, int(target_file_bytes / avg_record_bytes)),
        **_CSV_OPTIONS,
    ).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of the files under ``path`` as ``file_id`` (the file path), ``line_no`` and ``line_text``."""
    return number_lines(with_file_metadata(spark.read.text(path)))


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file path and split offset to each row of a batch or streaming text source."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def number_lines(text_df: DataFrame) -> DataFrame:
    """Assign 1-based line numbers within each file to the output of :func:`with_file_metadata`.

    A large file is read by many tasks. Each split numbers its own lines, and only the splits'
    line counts are accumulated per file.
    """
    lines = checkpoint(text_df.withColumn("serial", F.monotonically_increasing_id()))
    split_stats = lines.groupBy("file_id", "split_start").agg(
        F.max("serial").alias("last"), F.count("*").alias("size")
    )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    offsets = split_stats.select(
        "file_id", "split_start", (cumulative_lines - F.col("last")).alias("shift")
    )
    return lookup_join(lines, offsets, ["file_id", "split_start"]).select(
        "file_id", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )
