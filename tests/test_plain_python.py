"""Order, word-event and document parsing against plain-Python statements of the same rules.

Python's csv and json modules read the odd-rows folder independently; every
row must come out the same as the Spark operators' output.
"""

import csv
import json
import math
import re
from datetime import datetime, timedelta

from frames import data_dir
from shoreflow.plans import orders, sensors
from shoreflow.sources.tables import read_feed, read_table
from test_properties import python_iso

EPOCH = datetime(1970, 1, 1)
ORDER_NAMES = ["order_id", "order_product_name", "order_card_type", "order_amount", "order_datetime",
               "order_country_name", "order_city_name", "order_ecommerce_website_name"]


def _payloads(spark, base, name):
    return {(r.partition, r.offset): bytes(r.value).decode("utf-8", "replace")
            for r in read_feed(spark, base, name).collect() if r.value is not None}


def _python_order(text):
    fields = next(csv.reader([text])) if text else [""]
    fields = [None if f == "" else f for f in (fields + [None] * 8)[:8]]
    oid = fields[0]
    oid = int(oid) if oid is not None and re.fullmatch(r"[+-]?[0-9]+", oid) and -2**31 <= int(oid) < 2**31 else None
    amount = fields[3]
    amount = float(amount) if amount is not None and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?", amount) \
        else None
    return [oid, fields[1], fields[2], amount] + fields[4:]


def test_orders_parse_like_python_csv(spark):
    base = data_dir("odd")
    texts = _payloads(spark, base, "order_feed")
    for row in orders.parse_orders(spark, base).collect():
        assert [getattr(row, n) for n in ORDER_NAMES] == _python_order(texts[(row.partition, row.offset)])


def _python_document(text, number_long):
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    stamp, ts = doc.get("TimeStamp"), None
    if isinstance(stamp, dict) and "$date" in stamp:
        value = stamp["$date"]
        if isinstance(value, int) and not isinstance(value, bool):
            ts = EPOCH + timedelta(milliseconds=value)
        elif isinstance(value, str):
            ts = python_iso(value)
        elif number_long and isinstance(value, dict) and isinstance(value.get("$numberLong"), str) \
                and re.fullmatch(r"[+-]?[0-9]+", value["$numberLong"]):
            ts = EPOCH + timedelta(milliseconds=int(value["$numberLong"]))

    def measure(key):
        value = doc.get(key)
        if isinstance(value, bool):
            return None
        if isinstance(value, (int, float)):
            return float(value)
        return float(value) if value in ("NaN", "Infinity", "-Infinity") else None

    ident = doc.get("MeasurementID")
    ident = ident if isinstance(ident, int) and not isinstance(ident, bool) and -2**63 <= ident < 2**63 else None

    def text_of(key):
        return doc.get(key) if isinstance(doc.get(key), str) else None

    return [ts, measure("WaterTemperature"), measure("Turbidity"), measure("BatteryLife"), text_of("Beach"), ident,
            text_of("RawData"), stamp == "Error"]


def _same(got, want):
    if got is None or want is None:
        return got is None and want is None
    return all(a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))
               for a, b in zip(got, want))


def test_documents_decode_like_python_json(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = data_dir("odd")
    texts = _payloads(spark, base, "clean_sensor_feed")
    for r in sensors.decode_clean_json(spark, base).collect():
        got = None if not r.parsed else [r.ts, r.water_temperature, r.turbidity, r.battery_life, r.beach,
                                         r.measurement_id, r.raw_data]
        want = _python_document(texts[(r.partition, r.offset)], number_long=False)
        assert _same(got, want[:7] if want else None), r
    docs = {r["_id"]: r.doc for r in read_table(spark, base, "reading_store").collect()}
    for r in sensors.store_to_table(spark, base).collect():
        got = None if not r.parsed else [r.ts, r.water_temperature, r.turbidity, r.battery_life, r.beach,
                                         r.measurement_id, r.raw_data, r.ts_error]
        assert _same(got, _python_document(docs[r["_id"]], number_long=True)), r
