"""Reading a clinic table as a stream of files.

A table lives under a folder as `<name>.parquet`, either one file or a folder of files. The
file stream source needs a folder or a glob, so a single file is named through a one-file glob.
Files are taken in arrival (modification time) order; `max_files_per_trigger` bounds how many
one micro-batch reads, so a backlog is worked off in steady steps instead of one huge batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow.sources import storage
from clinicflow.sources.schemas import SCHEMAS
from clinicflow.sources.tables import table_path


def stream_path(spark: SparkSession, location: str, name: str) -> str:
    """Path for the file stream source of table `name` under `location`."""
    path = table_path(location, name)
    if storage.is_dir(spark, path):
        return path
    # A glob matching exactly this one file: "[t]" is the last letter of ".parquet".
    return path[:-1] + "[t]"


def read_stream(spark: SparkSession, location: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of table `name` under `location`, read with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, location, name))
