"""Readers for the landing zone, where a fetcher writes the market API responses."""

import datetime as dt

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from coinstrata import schemas
from coinstrata.functions.instants import utc_midnight
from coinstrata.sources.folders import is_file

LAYOUTS = ("parquet", "json", "bodies")
BATCH_BYTES = 4 * 2**30

_HTTP_OK = 200
_CORRUPT_RECORD_COLUMN = "damaged_line"


def read_landing(
    spark: SparkSession,
    path: str,
    layout: str = "parquet",
    fetched_at: dt.datetime | None = None,
) -> DataFrame:
    """Read landed responses, one row per request, with the JSON body as a string.

    The ``parquet`` and ``json`` (JSON Lines) layouts hold full responses, with status and run time.
    The ``bodies`` layout has one file per response, containing only the body. Its run time comes
    from the ``ingestion_date=...`` partition folder, or from ``fetched_at`` if there is none.
    Subpartitions such as ``run=063000`` identify runs by their UTC time of day.

    A corrupt JSON line becomes a malformed response, timestamped with its file's modification time,
    whose body is the file path and the line. It is then quarantined instead of failing the job.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {', '.join(LAYOUTS)}, not {layout}")
    if layout == "bodies":
        return _read_bodies(spark, path, fetched_at)
    return _load(spark.read, path, schemas.RESPONSE, layout)


def read_bronze_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read a delivery of typed rows, merging the schemas of all its files."""
    return spark.read.option("mergeSchema", True).parquet(path)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that arrive at ``path``, which may be a folder or a single file.

    Regardless of backlog, a micro-batch is capped at ``files_per_batch`` files if given, and at
    ``BATCH_BYTES`` otherwise.
    """
    if files_per_batch:
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
    # The file source requires a folder or a glob, so express a single file as a glob pattern.
    pattern = f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path
    return _load(reader, pattern, schema, file_format)


def _load(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType,
    file_format: str,
) -> DataFrame:
    if file_format != "json" or schema != schemas.RESPONSE:
        return (
            reader.schema(schema)
            .option("mode", "FAILFAST")
            .format(file_format)
            .load(path)
        )
    read_schema = schemas.build_schema(
        schema, **{_CORRUPT_RECORD_COLUMN: schemas.STRING}
    )
    records = (
        reader.schema(read_schema)
        .option("columnNameOfCorruptRecord", _CORRUPT_RECORD_COLUMN)
        .json(path)
    )
    response = F.struct(*schema.names)
    corrupt_record = F.coalesce(
        _CORRUPT_RECORD_COLUMN,
        F.when(F.col("ingestion_ts").isNull(), F.to_json(response)),
    )
    error_body = F.concat_ws("\n", "_metadata.file_path", corrupt_record)
    placeholder_response = F.struct(
        F.xxhash64(error_body).alias("response_id"),
        F.col("_metadata.file_modification_time").alias("ingestion_ts"),
        F.lit(None).cast("int").alias("page"),
        F.lit(_HTTP_OK).alias("http_status"),
        error_body.alias("body"),
    )
    landed_response = F.when(corrupt_record.isNull(), response).otherwise(
        placeholder_response
    )
    return records.select(landed_response.alias("landed")).select("landed.*")


def _read_bodies(
    spark: SparkSession, path: str, fetched_at: dt.datetime | None
) -> DataFrame:
    files = spark.read.text(path, wholetext=True)
    if "ingestion_date" in files.columns:
        run_time = utc_midnight(F.col("ingestion_date").cast("date"))
        if "run" in files.columns:
            hhmmss = F.col("run").cast("int")
            hours = (hhmmss / 10_000).cast("int")
            minutes = (hhmmss / 100).cast("int") % 100
            run_time += F.make_dt_interval(F.lit(0), hours, minutes, hhmmss % 100)
    elif fetched_at is not None and fetched_at.tzinfo is not None:
        run_time = F.lit(fetched_at)
    else:
        raise ValueError(
            "bodies outside ingestion_date=... folders need a zoned fetched_at"
        )
    return files.select(
        F.xxhash64("_metadata.file_path", run_time).alias("response_id"),
        run_time.alias("ingestion_ts"),
        F.lit(None).cast("int").alias("page"),
        F.lit(_HTTP_OK).alias("http_status"),
        F.col("value").alias("body"),
    )
