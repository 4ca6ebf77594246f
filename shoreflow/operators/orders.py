"""Order feed operators: parse comma-separated order lines, total and rank them.

Parsing uses ``from_csv`` with every field as text (quoted fields keep their
commas, nothing is trimmed, missing trailing fields are null, extra fields
are dropped) and then converts the two numeric fields behind strict regexes,
so a bad field nulls only itself. Every aggregate below is a partial + final
hash aggregate: a city with a seventh of all orders is combined inside each
task before the single exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoreflow.functions.numbers import parse_int32, parse_plain_decimal
from shoreflow.functions.text import decode_utf8
from shoreflow.session import materialize

ORDER_FIELDS = (
    "order_id", "order_product_name", "order_card_type", "order_amount", "order_datetime",
    "order_country_name", "order_city_name", "order_ecommerce_website_name",
)
ORDER_COLUMNS = ["partition", "offset", "broker_time", *ORDER_FIELDS]
_TEXT_SCHEMA = ", ".join(f"{f} STRING" for f in ORDER_FIELDS)
# yyyy-MM-dd, optionally one space, then HH:mm:ss.
ORDER_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2}) ?(\d{2}:\d{2}:\d{2})$"


def split_fields(line: Column) -> Column:
    """The eight order fields of a CSV line as a struct of strings.

    A quoted field keeps its commas; a doubled quote inside it stands for one
    quote, as the order-line encoder writes it. A quote that is never closed
    is an ordinary character, so the line is split at every comma from there.
    """
    return F.from_csv(_close_quotes(line), _TEXT_SCHEMA, {"escape": '"'})


# Whole fields from the start of the line, the last of which is followed by an unclosed quoted field.
_UNCLOSED = r'^((?:(?:"(?:[^"]|"")*+"[^,]*+|[^",][^,]*+)?,)*+)"((?:[^"]|"")*+)$'


def _close_quotes(line: Column) -> Column:
    """``line`` with an unclosed quoted field written as one quoted field that ends at the next comma."""
    rest = F.regexp_extract(line, _UNCLOSED, 2)
    first = F.substring_index(rest, ",", 1)
    closed = F.concat(F.regexp_extract(line, _UNCLOSED, 1), F.lit('"""'), F.replace(first, F.lit('"'), F.lit('""')), F.lit('"'),
                      F.substring(rest, F.length(first) + 1, F.length(rest)))
    return F.when(line.contains('"') & line.rlike(_UNCLOSED), closed).otherwise(line)


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside double-quoted fields excluded."""
    unquoted = F.regexp_replace(_close_quotes(line), r'"(?:[^"]|"")*"', "")
    return F.size(F.split(unquoted, ",", -1))


def parse_order_time(text: Column) -> Column:
    """Wall-clock TIMESTAMP_NTZ of ``yyyy-MM-dd[ ]HH:mm:ss`` naming a real time, else null."""
    normal = F.concat(F.regexp_extract(text, ORDER_TIME_PATTERN, 1), F.lit(" "),
                      F.regexp_extract(text, ORDER_TIME_PATTERN, 2))
    return F.when(text.rlike(ORDER_TIME_PATTERN), normal.try_cast("timestamp_ntz"))


def typed_order_fields(line: Column) -> list[Column]:
    """The eight order columns of a CSV line: ids and amounts typed, the rest text."""
    parts = split_fields(line)
    typed = []
    for name in ORDER_FIELDS:
        field = parts.getField(name)
        if name == "order_id":
            field = parse_int32(field)
        elif name == "order_amount":
            field = parse_plain_decimal(field)
        typed.append(field.alias(name))
    return typed


def parse_orders(messages: DataFrame) -> DataFrame:
    """One typed order row per non-null message, beside its broker time."""
    lines = messages.where(F.col("value").isNotNull()).select(
        "partition", "offset", F.col("timestamp").alias("broker_time"), decode_utf8(F.col("value")).alias("_line"))
    return lines.select("partition", "offset", "broker_time", *typed_order_fields(F.col("_line")))


def order_quarantine(messages: DataFrame) -> DataFrame:
    """Order messages that do not parse cleanly, with the reasons in a fixed order."""
    lines = messages.where(F.col("value").isNotNull()).select(
        "partition", "offset", decode_utf8(F.col("value")).alias("line"))
    f = split_fields(F.col("line"))
    reasons = F.array(
        F.when(field_count(F.col("line")) != 8, F.lit("field_count")),
        F.when(parse_int32(f.getField("order_id")).isNull(), F.lit("order_id")),
        F.when(parse_plain_decimal(f.getField("order_amount")).isNull(), F.lit("order_amount")),
        F.when(parse_order_time(f.getField("order_datetime")).isNull(), F.lit("order_datetime")),
    )
    checked = lines.select("partition", "offset", "line", F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"))
    return checked.where(F.size("reasons") > 0)


def money_sum(c: str) -> Column:
    """Sum of a money column, null when every value is null.

    Amounts are added as decimals, so a total does not depend on the order in
    which partitions or micro-batches combine; an amount too large for the
    decimal type, and what the sixth decimal cuts off, are added as doubles.
    """
    exact = F.col(c).try_cast("decimal(28,6)")
    decimal_part = F.sum(exact).cast("double")
    # Amounts of up to six decimals leave no rest, although their nearest double may differ in its last bits.
    cut = F.col(c) - exact.cast("double")
    rest = F.when(exact.isNull(), F.col(c)).when(F.abs(cut) > F.abs(F.col(c)) * 1e-15, cut)
    return F.when(F.count(c) > 0, F.coalesce(decimal_part, F.lit(0.0)) + F.coalesce(F.sum(rest), F.lit(0.0)))


def order_totals(orders: DataFrame) -> DataFrame:
    """Total order amount per (country, city) exactly as parsed; null is a group value."""
    return orders.groupBy("order_country_name", "order_city_name").agg(
        money_sum("order_amount").alias("total_order_amount"))


def order_totals_dedup(messages: DataFrame) -> DataFrame:
    """Order totals with byte-identical payloads counted once.

    Copies are removed by grouping on the payload bytes before parsing; the
    partial aggregate of that ``distinct`` combines copies inside each task.
    """
    distinct_payloads = messages.where(F.col("value").isNotNull()).select("value").distinct()
    orders = distinct_payloads.select(*typed_order_fields(decode_utf8(F.col("value"))))
    return order_totals(orders)


def order_totals_by_product(orders: DataFrame) -> DataFrame:
    """Order count and total amount per product name."""
    return orders.groupBy("order_product_name").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("order_amount").alias("total_amount"))


def order_totals_rollup(orders: DataFrame) -> DataFrame:
    """City, country and overall totals in one result, told apart by ``level``.

    ``rollup`` expands each row into three grouping sets before the partial
    aggregate; ``grouping_id`` names the level so a null country group is never
    mistaken for a subtotal.
    """
    rolled = orders.rollup("order_country_name", "order_city_name").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("orders"),
        money_sum("order_amount").alias("total_amount"))
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "country").otherwise("all")
    return rolled.select(level.alias("level"), "order_country_name", "order_city_name", "orders", "total_amount")


def top_products_per_country(orders: DataFrame, k: int = 3) -> DataFrame:
    """The k products with the highest summed amount in each country.

    Amounts are first summed per (country, product), so the ranking window
    sees one row per product, not one per order.
    """
    sums = orders.where(F.col("order_product_name").isNotNull() & F.col("order_amount").isNotNull()) \
        .groupBy("order_country_name", "order_product_name").agg(money_sum("order_amount").alias("total_amount"))
    w = Window.partitionBy("order_country_name").orderBy(F.col("total_amount").desc(),
                                                          F.col("order_product_name").asc())
    ranked = sums.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("order_country_name", "rank", "order_product_name", "total_amount")


def hourly_order_totals(orders: DataFrame) -> DataFrame:
    """Orders and amount per country and wall-clock hour of the order's own time."""
    timed = orders.withColumn("_t", parse_order_time(F.col("order_datetime"))).where(F.col("_t").isNotNull())
    return timed.groupBy("order_country_name", F.date_trunc("hour", F.col("_t")).cast("timestamp_ntz")
                         .alias("hour_start")).agg(
        F.count(F.lit(1)).alias("orders"), money_sum("order_amount").alias("total_amount"))


def website_order_share(orders: DataFrame) -> DataFrame:
    """Each website's share of its country's orders.

    The per-country total is a window over the already aggregated
    (country, website) rows, so it never sees individual orders.
    """
    counts = orders.groupBy("order_country_name", "order_ecommerce_website_name").agg(
        F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy("order_country_name"))
    return counts.withColumn("share", F.col("orders") / total)


def split_place(place: Column) -> tuple[Column, Column]:
    """``(city, country)``: the texts before and after the first comma of ``city,country``, up to a second comma.

    Nothing is trimmed; without a comma the country is null.
    """
    return F.split_part(place, F.lit(","), F.lit(1)), F.when(place.contains(","), F.split_part(place, F.lit(","), F.lit(2)))


def split_places(places: DataFrame) -> DataFrame:
    """``places`` with the ``city`` and ``country`` of its ``place`` column."""
    city, country = split_place(F.col("place"))
    return places.select("*", city.alias("city"), country.alias("country"))


def encode_order_lines(orders: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame,
                       website: str = "www.example.com") -> DataFrame:
    """Warehouse orders rendered as order-feed CSV lines (``seq, line``).

    All joins are left to Spark, which broadcasts nation and region by their
    size at run time. Customer joins orders on the customer key.
    """
    places = nation.select("n_nationkey", "n_regionkey", "n_name").join(
        region.select("r_regionkey", "r_name"), F.col("n_regionkey") == F.col("r_regionkey"))
    placed = (orders.select("o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate")
              .join(customer.select("c_custkey", "c_nationkey", "c_mktsegment"), F.col("o_custkey") == F.col("c_custkey"))
              .join(places, F.col("c_nationkey") == F.col("n_nationkey")))
    fields = F.struct(
        F.col("o_orderkey").cast("string"), F.col("c_mktsegment"), F.col("o_orderstatus"),
        F.bround(F.col("o_totalprice").cast("decimal(38,10)"), 2).cast("decimal(38,2)").cast("string"),
        F.date_format(F.col("o_orderdate"), "yyyy-MM-ddHH:mm:ss"), F.col("r_name"), F.col("n_name"), F.lit(website))
    # Quote only fields holding a comma or a quote, doubling inner quotes; nulls are empty.
    line = F.to_csv(fields, {"quoteAll": "false", "escape": '"', "nullValue": "", "emptyValue": "",
                             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    return placed.select(F.col("o_orderkey").alias("seq"), line.alias("line"))


def country_corrections(messages: DataFrame) -> DataFrame:
    """For each country name, the most frequent name within two edits of it that has more orders.

    Case does not count as an edit. Of two names within two edits, one of three
    equal parts of the shorter is found in the other, at most two characters
    from its place; only names that share such a part are compared.
    """
    line = decode_utf8(F.col("value"))
    names = (messages.where(F.col("value").isNotNull()).select(line.alias("line")).where(field_count(F.col("line")) == 8)
             .select(split_fields(F.col("line")).getField("order_country_name").alias("name")).where("name is not null")
             .groupBy("name").agg(F.count(F.lit(1)).alias("orders")))
    names = materialize(names.withColumn("form", F.lower("name")))
    best = F.min(F.struct((-F.col("orders")).alias("less"), "name"))
    forms = names.groupBy("form").agg(best.alias("best"))
    # Part k of a form of n characters starts after k * n / 3 characters.
    parts = forms.select(F.col("form").alias("short"), F.col("best").alias("short_best"), F.length("form").alias("size"),
                         F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("k"))
    start, end = "cast(floor(k * size / 3) as int)", "cast(floor((k + 1) * size / 3) as int)"
    parts = parts.withColumn("part", F.expr(f"substring(short, {start} + 1, {end} - {start})"))
    places = (forms.select(F.col("form").alias("long"), F.col("best").alias("long_best"),
                           F.explode(F.expr("sequence(greatest(length(form) - 2, 0), length(form))")).alias("size"))
              .select("*", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("k"))
              .select("*", F.explode(F.expr(f"sequence(greatest({start} - 2, 0), {start} + 2)")).alias("at"))
              .select("long", "long_best", "size", "k", F.expr(f"substring(long, at + 1, {end} - {start})").alias("part")).distinct())
    alike = parts.join(places, ["size", "k", "part"]).where(F.levenshtein("short", "long", 2) >= 0)
    both = alike.select(F.col("short").alias("form"), F.col("long_best").alias("best")).union(
        alike.select(F.col("long").alias("form"), F.col("short_best").alias("best")))
    found = both.groupBy("form").agg(F.min("best").alias("best"))
    return names.join(found, "form").select(
        F.col("name").alias("order_country_name"), "orders", F.col("best.name").alias("suggested_name"),
        (-F.col("best.less")).alias("suggested_orders")).where("suggested_orders > orders")
