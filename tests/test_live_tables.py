"""Tables and topics that streams keep up to date: any order, repeats and stops in the middle give the same."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ecomlens.operators import warehouse as wh
from ecomlens.session import run_folder
from ecomlens.sources.tables import read_table
from ecomlens.streaming import carts


@pytest.fixture(scope="module")
def messages(spark, data_root):
    return read_table(spark, os.path.join(data_root, "odd"), "change_events")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


class Stopped(Exception):
    pass


def test_carts_are_the_same_for_any_order_and_batches(spark, messages):
    marks = carts.cart_marks(wh.decode_change_events(messages))
    found = []
    for batches, order in ((1, 0), (3, 1), (3, 2)):
        table = carts.cart_table(run_folder(spark, "carts"), buckets=3)
        batch = F.pmod(F.xxhash64("msg_offset", F.lit(order)), F.lit(batches))
        numbered = messages.withColumn("batch", batch)
        for number in range(batches):
            part = carts.cart_marks(wh.decode_change_events(numbered.where(F.col("batch") == number)))
            table.merge(part.union(part), number)
        table.merge(marks.limit(0), batches)
        found.append(_rows(carts.abandoned_carts(spark, table)))
    assert found[0] and found[0] == found[1] == found[2]


def test_purchase_takes_a_cart_off_the_list_whenever_it_arrives(spark):
    # Made-up marks: bought later, bought before the cart arrives, bought in another session, two carts at once.
    at = [f"2020-01-0{day} 10:00:00" for day in range(1, 6)]

    def marks(*rows):
        raw = [(*key, t and at[t], price, t is None) for key, t, price in rows]
        schema = "user_id int, user_session string, product_id long, t string, price double, bought boolean"
        return spark.createDataFrame(raw, schema).selectExpr(
            "user_id", "user_session", "product_id",
            "if(bought, null, struct(to_timestamp(t) as carted_at, price)) as cart", "bought")

    table = carts.cart_table(run_folder(spark, "carts"), buckets=2)
    assert carts.abandoned_carts(spark, table) is None
    table.merge(marks(((1, "s", 7), 2, 5.0), ((2, "s", 7), None, 1.0), ((3, "s", 7), 3, 9.0), ((4, "S", 7), 1, 1.0)), 0)
    table.merge(marks(((1, "s", 7), None, 1.0), ((2, "s", 7), 1, 5.0), ((3, "s", 7), 3, 8.0), ((4, "s", 7), None, 1.0)), 1)
    left = {(r["user_id"], r["user_session"], r["price"]) for r in carts.abandoned_carts(spark, table).collect()}
    assert left == {(3, "s", 8.0), (4, "S", 1.0)}


def test_fields_are_read_alike_beside_one_of_another_type(spark):
    # Made-up messages; the second of each pair has a number as brand, which is no text.
    numbers = ['"price":7', '"price":1e3', '"price":0.30000000000000004', '"price":12345678901234567890123', '"age":3000000000']
    values = [f'{{"payload":{{"event_time":5,"user_session":"s",{number},"brand":{brand}}}}}' for number in numbers for brand in ('"b"', "1")]
    parsed = wh.parse_change_events(spark.createDataFrame([(value,) for value in values], "value string"))
    by_value = {row["value"]: row.asDict() for row in parsed.select("value", "_env.payload.*", "reason").collect()}
    for plain, mixed in zip(values[::2], values[1::2], strict=True):
        assert by_value[plain]["brand"] == "b" and by_value[mixed]["brand"] is None
        assert {**by_value[plain], "value": None, "brand": None} == {**by_value[mixed], "value": None}
    assert by_value[values[4]]["price"] == 0.30000000000000004 and by_value[values[8]]["age"] is None
