"""Screening resume files as they land in the drop folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiresight.operators import screening
from hiresight.session import run_dir
from hiresight.sources.resumes import DROP_FOLDER, list_resume_files
from hiresight.streaming.common import run, stream_table


def screening_records(files_stream: DataFrame, folder: str = DROP_FOLDER) -> DataFrame:
    """Streaming screening records, one per newly listed file (each path once)."""
    listed = list_resume_files(files_stream, folder).dropDuplicates(["path"])
    return screening.screen_resumes(listed)


def keep_screening_table(files_stream: DataFrame, table_path: str, checkpoint: str,
                         folder: str = DROP_FOLDER, until_caught_up: bool = True):
    """Append each new file's record to the screening table (exactly once: the
    file sink commits each batch in its own log)."""
    writer = (screening_records(files_stream, folder).writeStream
              .outputMode("append").format("parquet").option("path", table_path))
    return run(writer, checkpoint, until_caught_up)


def stream_resume_screening(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the resume listing of ``data_dir`` to the end; return the screening table."""
    out = output_dir or run_dir(spark, "resume_screening")
    keep_screening_table(stream_table(spark, data_dir, "resume_files"), f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table")


# The fixed schema of Spark's binaryFile source.
BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def stream_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Files landing in ``folder`` as a stream of file rows (``binaryFile`` source)."""
    return (spark.readStream.format("binaryFile").schema(BINARY_FILE)
            .option("recursiveFileLookup", "true").load(folder)
            .select(F.regexp_replace("path", r"^file:", "").alias("path"),
                    F.col("modificationTime").alias("modified_at"), "length", "content"))


def keep_folder_screening(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                          until_caught_up: bool = True):
    """Screen every file that lands in ``folder`` exactly once into ``table_path``."""
    return keep_screening_table(stream_folder(spark, folder), table_path, checkpoint, folder, until_caught_up)
