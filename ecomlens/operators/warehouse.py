"""Star schema from change-capture messages: decode, quarantine, dimensions and facts.

All transforms are stateless row expressions or keyed aggregates, so the same
functions run on batch tables and inside streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecomlens import schemas
from ecomlens.functions.dates import hour_id, hour_start, quarter_label, sunday_week_of_year, utc_date, utc_hour
from ecomlens.operators.rfm import MONEY

# Price bands of the product dimension: [low, medium) is 'low', [medium, high) 'medium'.
PRICE_BANDS = (0.0, 500.0, 1000.0)
MISSING_TEXT = "other"
MISSING_LEVEL = "Other"
PAYLOAD_FIELDS = [f.name for f in schemas.CHANGE_PAYLOAD.fields]


def _as_declared() -> str:
    """Matches the schema text of a variant object in which no declared field has another JSON type."""
    kinds = {"string": "STRING", "double": "BIGINT|FLOAT|DOUBLE|DECIMAL", "bigint": "BIGINT", "int": "BIGINT"}
    named = {kind: "|".join(f.name for f in schemas.CHANGE_PAYLOAD.fields if f.dataType.simpleString() == kind)
             for kind in kinds}
    others = "|".join(f"(?:{named[kind]}): (?!VOID|{right})" for kind, right in kinds.items())
    return f"(?s)^OBJECT(?!.*[< ](?:{others}))"


def _typed_payload() -> Column:
    """The fields of the variant ``_payload``; one of the wrong JSON type is null, not converted."""
    fields = []
    for field in schemas.CHANGE_PAYLOAD.fields:
        part = F.try_variant_get("_payload", f"$.{field.name}", "variant")
        kind = F.schema_of_variant(part)
        text = isinstance(field.dataType, T.StringType)
        right = kind == "STRING" if text else kind.rlike("^(BIGINT|FLOAT|DOUBLE|DECIMAL.*)$")
        value = F.try_variant_get("_payload", f"$.{field.name}", field.dataType.simpleString())
        fields.append(F.when(right, value).alias(field.name))
    return F.struct(*fields)


def parse_change_events(raw: DataFrame) -> DataFrame:
    """Attach the parsed envelope ``_env`` and the quarantine ``reason`` (null when usable).

    A value counts as parsed only if it is one strict JSON object and nothing
    else. It is read as the only item of a list, so that text after the object shows.
    """
    # Each explode gives one row. What it makes is worked out once, however many fields and filters use it.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit("]")))
    parsed = raw.withColumn("_json", F.explode(F.array(listed)))
    alone = F.try_variant_get("_json", "$[1]", "variant").isNull() & F.rtrim("value").endswith("}")
    payload = F.when(alone, F.try_variant_get("_json", "$[0].payload", "variant"))
    parsed = parsed.withColumn("_payload", F.explode(F.array(payload))).drop("_json")
    # Fields taken from a variant one by one cost many times as much as a whole object of the declared types.
    kinds = F.schema_of_variant("_payload")
    typed = (F.when(kinds.rlike(_as_declared()), F.from_json("value", schemas.CHANGE_ENVELOPE)["payload"])
             .when(kinds.startswith("OBJECT"), _typed_payload()))
    parsed = parsed.withColumn("_env", F.explode(F.array(F.struct(typed.alias("payload"))))).drop("_payload")
    p = F.col("_env.payload")
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(p.isNull(), F.lit("malformed"))
              .when(p["event_time"].isNull() | p["price"].isNull(), F.lit("bad_type"))
              .when(p["user_session"].isNull(), F.lit("null_session")))
    return parsed.withColumn("reason", reason)


def change_event_rejects(raw: DataFrame) -> DataFrame:
    """Messages that cannot enter the warehouse, each with the first reason that applies."""
    return (parse_change_events(raw).where(F.col("reason").isNotNull())
            .select("msg_partition", "msg_offset", "reason", "value"))


def _payload_columns() -> list[Column]:
    p = "_env.payload"
    cols = []
    for name in PAYLOAD_FIELDS:
        c = F.col(f"{p}.{name}")
        if name == "event_time":
            c = F.timestamp_micros(c)
        elif name == "start_date":
            c = F.date_from_unix_date(c)
        elif name in ("category_code", "brand"):
            c = F.coalesce(c, F.lit(MISSING_TEXT))
        alias = name.replace("campion_", "campaign_")
        cols.append(c.alias(alias))
    return cols


def decode_change_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable messages as typed event rows; redelivered copies stay separate rows.

    ``keep`` names extra message columns (such as ``msg_time``) to carry along.
    """
    return usable_events(parse_change_events(raw), keep)


def usable_events(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Event rows of messages that ``parse_change_events`` found usable."""
    return (parsed.where(F.col("reason").isNull())
            .select("msg_partition", "msg_offset", *keep, *_payload_columns()))


def transaction_id(partition: Column, offset: Column, topic: str = "transactions") -> Column:
    """32 lower-case hex digits fixed by the message position, so replays give the same id."""
    return F.md5(F.concat_ws(":", F.lit(topic), partition.cast("string"), offset.cast("string")))


def with_transaction_id(events: DataFrame) -> DataFrame:
    return events.withColumn("transaction_id", transaction_id(F.col("msg_partition"), F.col("msg_offset")))


def category_levels(code: Column) -> list[Column]:
    """First three '.'-separated levels of a category path; missing levels are 'Other'."""
    parts = F.split(F.coalesce(code, F.lit(MISSING_TEXT)), "[.]", -1)
    return [F.coalesce(F.get(parts, i), F.lit(MISSING_LEVEL)) for i in range(3)]


def split_category(events: DataFrame) -> DataFrame:
    """Add main_category, sub_category, sub_category2 and combined_event."""
    main, sub, sub2 = category_levels(F.col("category_code"))
    return events.withColumns({
        "main_category": main, "sub_category": sub, "sub_category2": sub2,
        "combined_event": F.concat(F.col("event_type"), F.lit("_"), main)})


def price_range(price: Column, bands=PRICE_BANDS) -> Column:
    """'low', 'medium' or 'high'; prices below the low bound fall through to 'high'."""
    low, medium, high = bands
    return (F.when((price >= low) & (price < medium), F.lit("low"))
            .when((price >= medium) & (price < high), F.lit("medium"))
            .otherwise(F.lit("high")))


def _latest(events: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Latest row per key by (event_time, msg_time, msg_partition, msg_offset), as a partial aggregate."""
    order = [c for c in ("event_time", "msg_time", "msg_partition", "msg_offset") if c in events.columns]
    latest = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                            *[F.col(c) for c in cols]))
    return events.groupBy(key).agg(latest.alias("_l")).select(key, *[F.col(f"_l.{c}").alias(c) for c in cols])


def product_columns(bands=PRICE_BANDS) -> list[Column]:
    """The product dimension's columns, from the fields of one event."""
    main, sub, sub2 = category_levels(F.col("category_code"))
    return [F.col("product_id"), F.col("category_id"),
            F.coalesce("category_code", F.lit(MISSING_TEXT)).alias("category_code"),
            F.coalesce("brand", F.lit(MISSING_TEXT)).alias("brand"), F.col("price"),
            main.alias("main_category"), sub.alias("sub_category"), sub2.alias("sub_category2"),
            price_range(F.col("price"), bands).alias("price_range")]


def product_dimension(events: DataFrame, bands=PRICE_BANDS) -> DataFrame:
    """One row per product from its latest event, with category levels and price band."""
    latest = _latest(events, "product_id", ["category_id", "category_code", "brand", "price"])
    return latest.select(*product_columns(bands))


def gender_label(g: Column, unknown: str | None = None) -> Column:
    """'Male' for exactly 'M', otherwise 'Female' (or ``unknown`` for values other than 'F')."""
    if unknown is None:
        return F.when(g == "M", F.lit("Male")).otherwise(F.lit("Female"))
    return F.when(g == "M", F.lit("Male")).when(g == "F", F.lit("Female")).otherwise(F.lit(unknown))


CUSTOMER_FIELDS = ["first_name", "last_name", "start_date", "email", "phone_number", "country",
                   "city", "gender", "age"]


def customer_columns() -> list[Column]:
    """The customer dimension's columns, from the fields of one event."""
    same = [F.col(c) for c in ("first_name", "last_name", "start_date", "email")]
    return [F.col("user_id").alias("customer_id"), *same, F.col("phone_number").alias("phone"), F.col("country"),
            F.col("city"), gender_label(F.col("gender")).alias("gender"), F.col("age")]


def customer_dimension(events: DataFrame) -> DataFrame:
    """One row per customer from the latest message, with gender spelled out."""
    return _latest(events, "user_id", CUSTOMER_FIELDS).select(*customer_columns())


TIME_COLUMNS = ["time_id", "full_date", "year", "quarter", "month", "day_of_week", "day_of_month",
                "day_of_year", "week_of_year", "hour"]


def time_attributes(hour: Column) -> list[Column]:
    """Calendar attributes of an hour on the UTC clock."""
    day = utc_date(hour)
    return [hour_id(hour).alias("time_id"), day.cast("string").alias("full_date"),
            F.year(day).alias("year"), quarter_label(day).alias("quarter"),
            F.month(day).alias("month"), F.date_format(day, "EEEE").alias("day_of_week"),
            F.dayofmonth(day).alias("day_of_month"), F.dayofyear(day).alias("day_of_year"),
            sunday_week_of_year(day).alias("week_of_year"), utc_hour(hour).alias("hour")]


def time_dimension(events: DataFrame) -> DataFrame:
    """One row per distinct event hour."""
    hours = events.select(hour_start("event_time").alias("_h")).distinct()
    return hours.select(*time_attributes(F.col("_h")))


def _own_id() -> Column:
    return transaction_id(F.col("msg_partition"), F.col("msg_offset")).alias("transaction_id")


def transaction_columns() -> list[Column]:
    """The transaction fact's columns, from the fields of one event."""
    main = category_levels(F.col("category_code"))[0]
    return [_own_id(), F.col("user_id").alias("customer_id"), F.col("user_session"),
            hour_id(F.col("event_time")).alias("time_id"), F.col("product_id"), F.col("event_type"),
            F.concat(F.col("event_type"), F.lit("_"), main).alias("combined_event"),
            F.when(F.col("event_type") == "purchase", F.col("price")).otherwise(F.lit(0.0)).alias("revenue")]


def transaction_fact(events: DataFrame) -> DataFrame:
    """One row per usable message: keys, session, labels and revenue (price of purchases)."""
    return events.select(*transaction_columns())


def campaign_columns() -> list[Column]:
    """The campaign fact's columns, from the fields of one event."""
    return [_own_id(), *[F.col(f"campaign_{i}") for i in range(1, 6)], F.col("used_discount")]


def campaign_fact(events: DataFrame) -> DataFrame:
    """Five campaign flags and discount use per transaction."""
    return events.select(*campaign_columns())


def warehouse_events(txn: DataFrame, campaign: DataFrame, customer: DataFrame, time: DataFrame) -> DataFrame:
    """Join the facts back to event grain; dimension keys are unique, so no row is added or lost."""
    t = time.select("time_id", F.col("full_date").cast("date").alias("event_date"))
    c = customer.select(F.col("customer_id"), "start_date")
    joined = (txn.join(campaign, "transaction_id", "left").join(c, "customer_id", "left")
              .join(F.broadcast(t), "time_id", "left"))
    return joined.select(
        "transaction_id", "event_date", "event_type", "user_session", F.col("revenue").alias("price"),
        F.col("customer_id").alias("user_id"), "start_date", *[f"campaign_{i}" for i in range(1, 6)],
        "used_discount")


def monthly_sales(events: DataFrame, product: DataFrame, customer: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue by month, product category and customer country, with subtotals.

    ``level`` tells how many of the three columns a row is grouped by; the others are null. ``events`` keep the
    message ``value``: equal ones are redeliveries of one change and count once. Sales are summed per
    product and customer before they meet the dimensions, so a hot product is a few rows by then.
    """
    sales = (events.where(F.col("event_type") == "purchase").withColumn("_change", F.sha2("value", 256))
             .dropDuplicates(["_change"]))
    month = F.date_format(utc_date("event_time"), "yyyy-MM")
    summed = sales.groupBy(month.alias("month"), "product_id", F.col("user_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(F.col("price").cast(MONEY)).alias("revenue"))
    placed = (summed.join(product.select("product_id", "main_category"), "product_id", "left")
              .join(customer.select("customer_id", "country"), "customer_id", "left"))
    totals = placed.rollup("month", "main_category", "country").agg(
        (3 - F.bit_count(F.grouping_id())).cast("int").alias("level"), F.sum("purchases").alias("purchases"),
        F.countDistinct("customer_id").alias("buyers"), F.sum("revenue").cast("double").alias("revenue"))
    return totals.select("level", "month", "main_category", "country", "purchases", "buyers", "revenue")
