"""CSV and TSV exports that round-trip through spreadsheets and Spark."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number
from pyspark.sql.types import StructType

from offerlens.functions.columns import named_columns
from offerlens.sources import files

TAB = "\t"
COMMA = ","

# Fits spreadsheet row limits and caps the input per task, as multiline CSV is not splittable.
RECORDS_PER_FILE = 1_000_000

# Quotes are escaped by doubling, nulls are empty fields, and timestamps are ISO 8601 in UTC.
_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
    "timeZone": "UTC",
}


def write_delimited(
    df: DataFrame,
    path: str,
    separator: str = TAB,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Export `df` to a new directory, preserving sort order across the part files."""
    files.require_absent(df.sparkSession, path)
    writer = df.write.options(
        **_DIALECT, sep=separator, maxRecordsPerFile=records_per_file
    )
    writer.csv(path)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, separator: str = TAB
) -> DataFrame:
    """Read a delimited export. Empty strings become null, and malformed records raise an error."""
    reader = spark.read.options(
        **_DIALECT, sep=separator, multiLine=True, mode="FAILFAST"
    )
    return reader.schema(schema).csv(path)


def read_numbered(
    spark: SparkSession, path: str, schema: StructType, separator: str = TAB
) -> DataFrame:
    """Read a delimited export and add `record_no`, a 1-based row number in file order.

    Rows are numbered per file and then offset, so only the per-file counts go to a single task.
    """
    records = read_delimited(spark, path, schema, separator).select(
        "*",
        *named_columns(
            task_no="CAST(regexp_extract(_metadata.file_name, '^part-([0-9]+)') AS INT)",
            file_no="CAST(regexp_extract(_metadata.file_name, 'c([0-9]+)[.]csv') AS INT)",
            read_order="monotonically_increasing_id()",
        ),
    )
    file_keys = ["task_no", "file_no"]
    records_before = F.sum("count").over(Window.orderBy(*file_keys)) - col("count")
    offsets = (
        records.groupBy(*file_keys)
        .count()
        .select(*file_keys, records_before.alias("records_before"))
    )
    file_row_number = row_number().over(
        Window.partitionBy(*file_keys).orderBy("read_order")
    )
    return (
        records.withColumn("in_file", file_row_number)
        .join(offsets.hint("shuffle_hash"), file_keys)
        .select(
            *named_columns(record_no="records_before + in_file"), *schema.fieldNames()
        )
    )
