"""Order parsing, totals, rollup levels, quarantine reasons and the encode/parse law."""

from datetime import date

from pyspark.sql import functions as F

from messages import topic_frame
from shoreflow.operators import orders

# Made-up order lines: clean, short, long, quoted, shifted and malformed.
LINES = [
    "1,Water Flask,PayLoop,10.50,2026-05-0100:22:26,Vestmark,Hallow Reach,shop.example",
    "2,Trail Lamp,NovaCard,bad,2026-05-01 01:00:00,Vestmark,Hallow Reach,shop.example",
    "3,\"Lamp, large\",NovaCard,2.25,2026-05-01T01:00:00,Vestmark,Hallow Reach,shop.example",
    "4,Lamp, large,NovaCard,2.25,2026-05-01 01:00:00,Vestmark,Hallow Reach,shop.example",
    "5,Mug,PayLoop,,2026-02-30 01:00:00,Estoria",
    "x6,Mug,PayLoop,1,204.50,2026-05-01 01:00:00,Estoria,Quarry Hill,shop.example",
    " 7 ,Mug,PayLoop,-3,2026-05-0101:10:00,vestmark,Hallow Reach,shop.example",
    "",
    None,
]


def test_parse_orders_fields(spark):
    rows = orders.parse_orders(topic_frame(spark, LINES)).orderBy("offset").collect()
    assert len(rows) == 8
    assert (rows[0].order_id, rows[0].order_amount, rows[0].order_city_name) == (1, 10.5, "Hallow Reach")
    assert rows[1].order_amount is None and rows[1].order_card_type == "NovaCard"
    assert rows[2].order_product_name == "Lamp, large" and rows[2].order_amount == 2.25
    assert rows[3].order_product_name == "Lamp" and rows[3].order_card_type == " large"
    assert rows[4].order_amount is None and rows[4].order_city_name is None
    assert rows[5].order_id is None and rows[5].order_amount == 1.0
    assert rows[6].order_id is None and rows[6].order_amount == -3.0 and rows[6].order_country_name == "vestmark"
    assert all(getattr(rows[7], f) is None for f in orders.ORDER_FIELDS)


def test_quarantine_reasons(spark):
    rows = {r.offset: r.reasons for r in orders.order_quarantine(topic_frame(spark, LINES)).collect()}
    assert 0 not in rows
    assert rows[1] == ["order_amount"]
    assert rows[2] == ["order_datetime"]
    assert rows[3] == ["field_count", "order_amount", "order_datetime"]
    assert rows[4] == ["field_count", "order_amount", "order_datetime"]
    assert rows[5] == ["field_count", "order_id", "order_datetime"]
    assert rows[6] == ["order_id"]
    assert rows[7] == ["field_count", "order_id", "order_amount", "order_datetime"]


def test_totals_keep_null_groups_and_null_sums(spark):
    lines = ["1,A,c,1.10,t,X,C1,w", "2,A,c,2.20,t,X,C1,w", "3,A,c,bad,t,X,C2,w", "4,A,c,5", "5,A,c,1,t,x,C1,w"]
    totals = {(r.order_country_name, r.order_city_name): r.total_order_amount
              for r in orders.order_totals(orders.parse_orders(topic_frame(spark, lines))).collect()}
    assert totals == {("X", "C1"): 3.3, ("X", "C2"): None, (None, None): 5.0, ("x", "C1"): 1.0}


def test_rollup_levels_tell_null_groups_apart(spark):
    lines = ["1,A,c,1,t,X,C1,w", "2,A,c,2,t,X,C2,w", "3,A,c,4"]
    rows = {(r.level, r.order_country_name, r.order_city_name): (r.orders, r.total_amount)
            for r in orders.order_totals_rollup(orders.parse_orders(topic_frame(spark, lines))).collect()}
    assert rows == {("city", "X", "C1"): (1, 1.0), ("city", "X", "C2"): (1, 2.0), ("city", None, None): (1, 4.0),
                    ("country", "X", None): (2, 3.0), ("country", None, None): (1, 4.0), ("all", None, None): (3, 7.0)}


def test_dedup_counts_identical_payloads_once(spark):
    lines = ["1,A,c,1,t,X,C1,w", "1,A,c,1,t,X,C1,w", "1,A,c,2,t,X,C1,w"]
    rows = orders.order_totals_dedup(topic_frame(spark, lines)).collect()
    assert [(r.order_country_name, r.total_order_amount) for r in rows] == [("X", 3.0)]


def test_top_products_ties_go_to_smaller_name(spark):
    lines = ["1,B,c,5,t,X,C,w", "2,A,c,5,t,X,C,w", "3,C,c,9,t,X,C,w", "4,D,c,1,t,X,C,w"]
    rows = orders.top_products_per_country(orders.parse_orders(topic_frame(spark, lines))).orderBy("rank").collect()
    assert [(r.rank, r.order_product_name) for r in rows] == [(1, "C"), (2, "A"), (3, "B")]


def test_encoded_lines_parse_back(spark):
    customers = spark.createDataFrame([(1, 10, 'SEG, "A"'), (2, 11, None)], "c_custkey BIGINT, c_nationkey BIGINT, c_mktsegment STRING")
    nations = spark.createDataFrame([(10, 0, "NATION,10"), (11, 0, "NATION_11")], "n_nationkey BIGINT, n_regionkey BIGINT, n_name STRING")
    regions = spark.createDataFrame([(0, "EUROPE")], "r_regionkey BIGINT, r_name STRING")
    placed = spark.createDataFrame([(7, 1, "F", 2.675, date(1998, 10, 3)), (8, 2, "O", 1234567.0, date(1999, 1, 16))],
                                   "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, o_orderdate DATE")
    lines = orders.encode_order_lines(placed, customers, nations, regions)
    got = {r.seq: r.line for r in lines.collect()}
    assert got[8] == "8,,O,1234567.00,1999-01-1600:00:00,EUROPE,NATION_11,www.example.com"
    as_messages = lines.select(F.lit(None).cast("binary").alias("key"), F.col("line").cast("binary").alias("value"),
                               F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("seq").alias("offset"),
                               F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    parsed = {r.offset: r for r in orders.parse_orders(as_messages).collect()}
    assert parsed[7].order_product_name == 'SEG, "A"' and parsed[7].order_city_name == "NATION,10"
    assert parsed[7].order_amount == 2.68 and parsed[7].order_datetime == "1998-10-0300:00:00"
    assert parsed[8].order_product_name is None and parsed[8].order_id == 8
