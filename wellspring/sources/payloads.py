"""Landed API payloads: validation, flattening and selection of series.

Each body is parsed once, strictly and JVM-side; the parsed records are written to
the checkpoint folder, from where rejects, the newest fetches and their records are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.functions.numeric import coerce_numeric
from wellspring.session import checkpointed

RECORD_SCHEMA = "period string, value string, countryRegionId string, productId string, activityId string"
# Elements of the data list are read as text first, so an odd one can't spoil the others.
BODY_SCHEMA = "body array<struct<response: struct<data: array<string>>>>, complete boolean, _corrupt_record string"
STRICT_JSON = {"columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

PAYLOAD_ERRORS = ["null_body", "invalid_json", "no_response", "no_data", "empty_data"]


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """``payloads`` without ``body``, with its ``records`` and ``error`` (NULL for a valid payload).

    The JSON reader stops at the end of the first value. The body is therefore read as the only
    element of a list that more text follows: anything after the body's end breaks the list.
    """
    enclosed = F.concat(F.lit('{"body": ['), F.col("body"), F.lit('], "complete": true}'))
    parsed = payloads.withColumn("_json", F.from_json(enclosed, BODY_SCHEMA, STRICT_JSON))
    whole = F.col("_json._corrupt_record").isNull() & F.col("_json.complete") & (F.size("_json.body") == 1)
    response = F.get(F.col("_json.body"), F.lit(0))["response"]
    error = (
        F.when(F.col("body").isNull(), "null_body")
        .when(~F.coalesce(whole, F.lit(False)), "invalid_json")
        .when(response.isNull(), "no_response")
        .when(response["data"].isNull(), "no_data")
        .when(F.size(response["data"]) == 0, "empty_data")
    )
    records = F.transform(response["data"], lambda r: F.when(r.startswith("{"), F.from_json(r, RECORD_SCHEMA)))
    others = [c for c in payloads.columns if c != "body"]
    return checkpointed(parsed.select(*others, error.alias("error"), records.alias("records")))


def payload_errors(parsed: DataFrame) -> DataFrame:
    """Rejected payloads with their reason."""
    return parsed.where(F.col("error").isNotNull()).select("payload_id", "request_key", F.col("error").alias("reason"))


def record_value(raw: Column) -> Column:
    """A record value: a JSON number or numeric text; anything else is NULL."""
    return coerce_numeric(raw)


def payload_records(parsed: DataFrame) -> DataFrame:
    """One row per record of each valid payload, with its position in the body."""
    return (
        parsed.where(F.col("error").isNull())
        .select(
            "payload_id", "route", "request_key", "fetched_at",
            F.posexplode("records").alias("record_index", "r"),
        )
        .select(
            "payload_id", "route", "request_key", "fetched_at", "record_index",
            F.col("r.period").alias("period"),
            record_value(F.col("r.value")).alias("value"),
            F.col("r.countryRegionId").alias("country_region_id"),
            F.col("r.productId").alias("product_id"),
            F.col("r.activityId").alias("activity_id"),
        )
        .where(F.col("value").isNotNull())
    )


def json_series_extract(parsed: DataFrame) -> DataFrame:
    """period and numeric value of every record of every valid parsed payload, by payload then period."""
    return payload_records(parsed).select("payload_id", "period", "value").orderBy("payload_id", "period")


def newest_valid_fetch(parsed: DataFrame) -> DataFrame:
    """For each request key, the valid payload with the latest fetch (ties to the larger id)."""
    return (
        parsed.where(F.col("error").isNull())
        .groupBy("request_key")
        .agg(F.max_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id"))
    )


LANDED_COLUMNS = ["request_key", "route", "payload_id", "period", "value", "country_region_id", "product_id", "activity_id"]


def land_series_payloads(payloads: DataFrame, keep_order: bool = False) -> DataFrame:
    """The records of each request key's newest valid fetch; each fetch replaces the previous one."""
    return newest_records(parse_payloads(payloads), keep_order)


def newest_records(parsed: DataFrame, keep_order: bool = False) -> DataFrame:
    """The records of each request key's newest valid fetch among parsed payloads."""
    newest = newest_valid_fetch(parsed)
    records = payload_records(parsed.join(newest, ["request_key", "payload_id"], "left_semi"))
    extra = ["fetched_at", "record_index"] if keep_order else []
    return records.select(*LANDED_COLUMNS, *extra)


def series_select(landed: DataFrame, country: str, product: str, activity: str, start: str) -> DataFrame:
    """One series by its facets, from ``start`` (``YYYY-MM``), ascending by period; no row cap."""
    return (
        landed.where(
            (F.col("country_region_id") == country)
            & (F.col("product_id") == product)
            & (F.col("activity_id") == activity)
            & (F.col("period") >= start)
        )
        .select("period", "value")
        .orderBy("period")
    )
