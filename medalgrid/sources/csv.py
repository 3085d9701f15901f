"""The medals table as CSV in the default dialect of Python's csv module, and back.

Dialect: comma separated, a field quoted only when it holds a comma, quote
or line break, inner quotes doubled, null and '' as an empty field, records
ending in CR LF, UTF-8, nothing trimmed, a header in every part file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medalgrid.schema import MEDAL_COLUMNS, MEDALS


def csv_field(value: F.Column) -> F.Column:
    """One field in the dialect: quoted only when it holds a comma, quote, CR or LF."""
    v = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(v.isNull(), F.lit("")).when(v.rlike('[,"\r\n]'), quoted).otherwise(v)


def write_results_csv(df: DataFrame, path: str) -> None:
    """Write the nine medal columns as a folder of CSV part files.

    Records are built with column expressions and written by the text
    writer, so field text (line breaks inside quoted fields included) is
    written exactly.  Each task writes one part file; its first record
    carries the header line, recognised by the record number that
    ``monotonically_increasing_id`` keeps in its low 33 bits. An empty table
    gives one file with the header alone.
    """
    record = F.concat_ws(",", *[csv_field(F.col(c)) for c in MEDAL_COLUMNS])
    first_in_task = (F.monotonically_increasing_id() % F.lit(1 << 33)) == 0
    header = ",".join(MEDAL_COLUMNS) + "\r\n"
    text = F.when(first_in_task, F.concat(F.lit(header), record)).otherwise(record)
    lines = df.select(text.alias("value"))
    if df.isEmpty():
        lines = df.sparkSession.createDataFrame([(header.rstrip(),)], "value string").coalesce(1)
    # A session limit on records per file would start files without a header.
    lines.write.mode("overwrite").options(lineSep="\r\n", maxRecordsPerFile=0).text(path)


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    """The nine columns as text; records are read one by one, line breaks in quotes included."""
    schema = ", ".join(f"{column} string" for column in MEDAL_COLUMNS)
    return spark.read.schema(schema).csv(
        path, header=True, multiLine=True, lineSep="\r\n", quote='"', escape='"',
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The data records of a written CSV folder as text, headers left out."""
    return _read_text(spark, path).select(F.concat_ws(",", *[csv_field(F.col(c)) for c in MEDAL_COLUMNS]).alias("line"))


def read_results_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported CSV (header, quoted fields, CR LF records) into the medals schema."""
    return _read_text(spark, path).withColumn("Year", F.col("Year").try_cast("int"))


def convert_results(spark: SparkSession, src: str, json_dir: str, parquet_dir: str) -> DataFrame:
    """Convert an exported CSV folder into JSON lines and Parquet; return the Parquet rows."""
    medals = read_results_csv(spark, src)
    medals.write.mode("overwrite").json(json_dir)
    spark.read.schema(MEDALS).json(json_dir).write.mode("overwrite").parquet(parquet_dir)
    return spark.read.parquet(parquet_dir).select(*MEDAL_COLUMNS)
