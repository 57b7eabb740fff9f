"""Ingest messages decoded by Spark agree with a plain-Python decoder."""

from __future__ import annotations

import base64
import binascii
import json
import re

from pyspark.sql import types as T

from farebox.plans.tables import ingest_requests
from farebox.sources.ingest import accepted_months, decode_ingest_requests

SCHEMA = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("body", T.StringType())])


def python_decode(body):
    """Plain-Python decoder written directly from the message rules."""
    try:
        envelope = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(envelope, dict) or not isinstance(envelope.get("message"), dict):
        return None
    data = envelope["message"].get("data")
    if not isinstance(data, str) or not re.fullmatch(r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", data):
        return None
    try:
        payload = json.loads(base64.b64decode(data, validate=True).decode("utf-8"))
    except (binascii.Error, UnicodeDecodeError, ValueError):
        return None
    if not isinstance(payload, dict):
        return None

    def text(key, default):
        if key not in payload:
            return default
        v = payload[key]
        if isinstance(v, bool) or v is None:
            return None
        if isinstance(v, int):
            return str(v)
        return v if isinstance(v, str) else None

    year, month = text("year", "2025"), text("month", "01")
    if year is None or month is None:
        return None
    if not re.fullmatch(r"[0-9]{4}", year) or not re.fullmatch(r"[0-9]{1,2}", month) or not 1 <= int(month) <= 12:
        return None
    return int(year), int(month)


def encode(payload: str) -> str:
    return base64.b64encode(payload.encode("utf-8")).decode("ascii")


def envelope(payload: str) -> str:
    return json.dumps({"message": {"data": encode(payload), "messageId": "1"}, "subscription": "s"})


# Made-up message bodies for the test, covering each way a message can fail.
HANDMADE = [
    # Made-up malformed messages: line ends in values, a message that is a string, text after the JSON, single quotes.
    envelope('{"year": "2025\\n", "month": "01"}'),
    envelope('{"year": "2025", "month": "03\\n"}'),
    '{"message": "{\\"data\\": \\"e30=\\"}"}',
    envelope("{}") + " trailing",
    envelope("{}") + "] , [1",
    envelope("{}") + ",0]",
    envelope("{}") + ',"b":0}',
    envelope('{"year":"2025","month":"03"},0] and anything'),
    envelope('{"year":"2025","month":"03"},"b":0} and anything'),
    envelope('{"year": "2025"} trailing'),
    envelope("{'year': '2025'}"),
    envelope('{"year": "2025", "month": "02"}'),
    envelope('{"year": 2025, "month": 12}'),
    envelope('{"month": "9"}'),
    envelope('{"year": "2024"}'),
    envelope("{}"),
    envelope('{"year": "2025", "month": "00"}'),
    envelope('{"year": "2025", "month": "013"}'),
    envelope('{"year": "25", "month": "1"}'),
    envelope('{"year": "2025", "month": " 1"}'),
    envelope('{"year": "2025", "month": 1.0}'),
    envelope('{"year": "2025", "month": null}'),
    envelope('["2025", "01"]'),
    envelope("year=2025&month=06"),
    json.dumps({"message": {"data": "%%not-base64%%"}}),
    json.dumps({"message": {"data": "abc"}}),
    json.dumps({"message": "text"}),
    json.dumps({"subscription": "s"}),
    "ping",
    "",
    None,
]


def check(spark, requests):
    decoded = {r["request_id"]: r for r in decode_ingest_requests(requests).collect()}
    for row in requests.collect():
        expected = python_decode(row["body"])
        got = decoded[row["request_id"]]
        if expected is None:
            assert got["status"] == "rejected", row["body"]
            assert got["year"] is None and got["month"] is None and got["file_name"] is None
        else:
            assert got["status"] == "accepted", row["body"]
            assert (got["year"], got["month"]) == expected, row["body"]
            assert got["file_name"] == f"yellow_tripdata_{expected[0]:04d}-{expected[1]:02d}.parquet"
    return decoded


def test_handmade_messages(spark):
    requests = spark.createDataFrame(list(enumerate(HANDMADE)), SCHEMA)
    decoded = check(spark, requests)
    assert sum(r["status"] == "accepted" for r in decoded.values()) == 5


def test_inbox_tables(spark, sf01, odd):
    for folder in (sf01, odd):
        check(spark, ingest_requests(spark, folder))


def test_accepted_months_are_distinct(spark, sf01):
    months = accepted_months(decode_ingest_requests(ingest_requests(spark, sf01))).collect()
    keys = [(r["year"], r["month"]) for r in months]
    assert len(keys) == len(set(keys))
