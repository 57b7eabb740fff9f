"""Monthly ingest messages: decode, validate and resolve the month each one asks for.

A message body is a push envelope ``{"message": {"data": <base64>, ...}, ...}``
whose data decodes to a UTF-8 JSON object such as ``{"year": "2025", "month":
"01"}``. A missing year means 2025 and a missing month means 01. Values may be
JSON strings or integers and are taken as text exactly (never trimmed). A
request is accepted only when the year is four digits and the month is one or
two digits from 1 to 12. Every step is a built-in expression, so a whole inbox
decodes in one pass; redelivered messages are judged on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_YEAR_TEXT = "2025"
DEFAULT_MONTH_TEXT = "01"

# Strict standard base64: groups of four alphabet characters, optional padding.
BASE64_PATTERN = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
YEAR_PATTERN = r"^[0-9]{4}\z"
MONTH_PATTERN = r"^[0-9]{1,2}\z"


def is_json_object(text: str, path: str = ""):
    """Whether column ``text`` is one JSON object and nothing else, or has one at ``path``.

    The text is parsed as the first of two elements and as the first of two
    fields, since a parser stops at the end of a value and would not see what
    follows it. No text but a single value fits both.
    """
    parsed = f"try_parse_json(concat('[', {text}, ',0]'))"
    as_field = f"try_parse_json(concat('{{\"a\":', {text}, ',\"b\":0}}'))"
    return F.expr(
        f"coalesce(schema_of_variant(try_variant_get({parsed}, '$[0]{path}', 'variant')) LIKE 'OBJECT%'"
        f" AND schema_of_variant(try_variant_get({parsed}, '$[0]', 'variant')) LIKE 'OBJECT%'"
        f" AND try_variant_get({parsed}, '$[1]', 'int') = 0"
        f" AND try_variant_get({parsed}, '$[2]', 'variant') IS NULL"
        f" AND try_variant_get({as_field}, '$.b', 'int') = 0, false)"
    )


def _payload_value(keys: str, parsed: str, key: str, default: str):
    """Text of ``key`` in the payload; ``default`` when the key is absent."""
    return F.when(F.array_contains(F.col(keys), F.lit(key)), F.col(f"{parsed}.{key}")).otherwise(F.lit(default))


def decode_ingest_requests(requests: DataFrame, body_col: str = "body", id_col: str = "request_id") -> DataFrame:
    """One row per request: ``request_id, status, year, month, file_name``.

    ``status`` is ``accepted`` or ``rejected``; rejected rows carry NULL year,
    month and file name. Requests without a ``message`` object are rejected
    before anything else is looked at.
    """
    body = F.col(body_col)
    steps = (
        requests.select(F.col(id_col).alias("request_id"), body.alias("_body"))
        .withColumn("_data", F.when(is_json_object("_body", ".message"), F.get_json_object("_body", "$.message.data")))
        .withColumn(
            "_payload",
            F.when(
                F.col("_data").rlike(BASE64_PATTERN),
                F.expr("try_validate_utf8(cast(try_to_binary(_data, 'base64') as string))"),
            ),
        )
        .withColumn("_payload_keys", F.when(is_json_object("_payload"), F.json_object_keys("_payload")))
        .withColumn("_parsed", F.from_json("_payload", "year string, month string"))
        .withColumn("_year_text", _payload_value("_payload_keys", "_parsed", "year", DEFAULT_YEAR_TEXT))
        .withColumn("_month_text", _payload_value("_payload_keys", "_parsed", "month", DEFAULT_MONTH_TEXT))
    )
    month_num = F.when(F.col("_month_text").rlike(MONTH_PATTERN), F.col("_month_text").cast("int"))
    valid = (
        F.col("_payload_keys").isNotNull()
        & F.coalesce(F.col("_year_text").rlike(YEAR_PATTERN), F.lit(False))
        & F.coalesce(F.col("_month_text").rlike(MONTH_PATTERN), F.lit(False))
        & F.coalesce(month_num.between(1, 12), F.lit(False))
    )
    year = F.when(valid, F.col("_year_text").cast("int"))
    month = F.when(valid, month_num)
    file_name = F.when(valid, F.format_string("yellow_tripdata_%04d-%02d.parquet", year, month))
    return steps.select(
        "request_id",
        F.when(valid, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        year.alias("year"),
        month.alias("month"),
        file_name.alias("file_name"),
    )


def accepted_months(decoded: DataFrame) -> DataFrame:
    """Distinct ``(year, month, file_name)`` asked for by accepted requests."""
    return decoded.where(F.col("status") == "accepted").select("year", "month", "file_name").distinct()
