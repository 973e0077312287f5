"""Bronze layer: typed coin records with ingestion time and source metadata."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, StructType

from coinstrata import schemas
from coinstrata.functions.instants import utc_date
from coinstrata.functions.json_bodies import extract_objects, parse_body, quote_numbers
from coinstrata.functions.numbers import is_numeric_text, to_double, to_integer
from coinstrata.operators.dates import broadcast_join_on_date

SOURCE = "markets_api"
OK = "ok"
_MIN_HTTP_ERROR_STATUS = 400


def is_successful_response() -> Column:
    """Return whether the HTTP status is present and is not an error."""
    return F.coalesce(F.col("http_status") < _MIN_HTTP_ERROR_STATUS, F.lit(False))


def validate_responses(
    responses_df: DataFrame, payload_schema: StructType = schemas.PAYLOAD
) -> DataFrame:
    """Validate each response independently and extract the fields of valid payloads as strings.

    Adds ``ingestion_date``, ``record_count``, ``records``, ``bad_field`` and ``verdict``. The
    verdict is the first matching status:

    - ``http_error``: the HTTP status is missing or is an error;
    - ``malformed``: the body is not a JSON array containing only objects;
    - ``empty``: the array is empty;
    - ``missing_field``: a field of ``payload_schema`` is absent from every object;
    - ``bad_number``: a double field contains a non-null, non-numeric value;
    - ``ok``.

    Unparseable integers pass validation and become null. Only rejected responses keep their body.
    """
    objects = F.col("_objects")
    double_fields = [
        field.name for field in payload_schema if isinstance(field.dataType, DoubleType)
    ]
    missing_fields = F.filter(
        F.lit(payload_schema.names),
        lambda name: ~F.exists(objects, lambda coin: F.map_contains_key(coin, name)),
    )
    non_numeric_fields = F.filter(
        F.lit(double_fields).cast("array<string>"),
        lambda name: F.exists(objects, lambda coin: ~is_numeric_text(coin[name])),
    )
    verdict = (
        F.when(~is_successful_response(), "http_error")
        .when(objects.isNull(), "malformed")
        .when(F.size(objects) == 0, "empty")
        .when(F.col("_missing").isNotNull(), "missing_field")
        .when(F.col("_unreadable").isNotNull(), "bad_number")
        .otherwise(OK)
    )
    records = F.transform(
        objects,
        lambda coin: F.struct(
            *(coin[name].alias(name) for name in payload_schema.names)
        ),
    )
    is_valid = F.col("verdict") == OK
    return (
        responses_df.withColumn(
            "_parsed",
            F.when(is_successful_response(), parse_body(F.col("body"), quote_numbers)),
        )
        .withColumn("_objects", extract_objects(F.col("_parsed")))
        .withColumns(
            {
                "_missing": F.array_min(missing_fields),
                "_unreadable": F.array_min(non_numeric_fields),
            }
        )
        .withColumn("verdict", verdict)
        .withColumns(
            {
                "ingestion_date": utc_date(F.col("ingestion_ts")),
                "record_count": F.array_size(objects),
                "bad_field": F.when(
                    F.size(objects) > 0, F.coalesce("_missing", "_unreadable")
                ),
                "records": F.when(is_valid, records),
                "body": F.when(~is_valid, F.col("body")),
            }
        )
        .drop("_parsed", "_objects", "_missing", "_unreadable")
    )


def rejected_responses(validated_df: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their bodies and rejection reasons."""
    return validated_df.filter(F.col("verdict") != OK).select(
        *schemas.REJECTED_RESPONSE.names
    )


def select_first_valid_runs(validated_df: DataFrame) -> DataFrame:
    """Filter to valid responses, then keep the earliest run for each date."""
    valid_df = validated_df.filter(F.col("verdict") == OK)
    first_runs_df = valid_df.groupBy("ingestion_date").agg(
        F.min("ingestion_ts").alias("_first_run")
    )
    return (
        broadcast_join_on_date(valid_df, first_runs_df)
        .filter(F.col("ingestion_ts") == F.col("_first_run"))
        .drop("_first_run")
    )


def build_bronze(
    validated_df: DataFrame,
    payload_schema: StructType = schemas.PAYLOAD,
    source: str = SOURCE,
    lineage: Sequence[str] = (),
) -> DataFrame:
    """Explode valid responses into one typed row per object, keeping the ``lineage`` columns."""
    # The condition stops Spark from inferring a filter that would parse each body a second time.
    records = F.when(F.col("verdict") == OK, F.col("records"))
    coin = F.col("_coin")
    return validated_df.withColumn("_coin", F.explode(records)).select(
        *(
            _coerce(coin[field.name], field.dataType).alias(field.name)
            for field in payload_schema
        ),
        "ingestion_ts",
        "ingestion_date",
        F.lit(source).alias("source"),
        *lineage,
    )


def _coerce(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return to_integer(text, data_type)
    if isinstance(data_type, DoubleType):
        return to_double(text)
    return text.try_cast(data_type)
