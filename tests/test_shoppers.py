"""Served recommendations, purchase paths and churn risk on small made-up rows."""

import random

from pyspark.sql import functions as F
from ecomlens.functions.numbering import ranks_among
from ecomlens.functions.ranges import distinct_in_ranges
from ecomlens.operators import served


def test_showings_count_events_from_then_to_before_seven_days(spark):
    at = lambda text: F.to_timestamp(F.lit(f"2020-01-{text}"))
    shown = spark.range(1).select(F.lit(1).alias("user_id"), F.explode(F.array(*map(F.lit, (5, 6, 7, 8, None)))).alias("product_id"),
                                  at("10 12:00:00").alias("shown_at"), F.lit(2).alias("position"))
    events = [(5, "10 12:00:00", "view"), (5, "17 11:59:59", "purchase"), (6, "17 12:00:00", "view"),
              (6, "10 11:59:59", "purchase"), (7, "11 00:00:00", "cart")]
    rows = None
    for product, time, kind in events * 2:
        row = spark.range(1).select(F.lit(1).alias("user_id"), F.lit(product).alias("product_id"),
                                    at(time).alias("event_time"), F.lit(kind).alias("event_type"))
        rows = row if rows is None else rows.union(row)
    found = {r["product_id"]: tuple(r)[1:5] for r in served.recommendation_performance(shown.union(shown), rows).collect()}
    assert found == {5: (2, 2.0, 2, 2), 6: (2, 2.0, 0, 0), 7: (2, 2.0, 0, 0), 8: (2, 2.0, 0, 0)}


def test_distinct_counts_of_ranges_equal_plain_sets(spark):
    pick = random.Random(11)
    events, ranges = [], []
    for key in range(4):
        last = {}
        for at in sorted(pick.choice([pick.randrange(10**6), pick.randrange(300)]) for _ in range(120)):
            thing = pick.randrange(12)
            events.append((key, at, last.get(thing), thing))
            last[thing] = at
        for number in range(60):
            low = pick.choice([events[-1][1], pick.randrange(10**6), pick.randrange(300)])
            ranges.append((key, number, low, low + pick.choice([0, 1, 7, 8, 64, 5000, 10**6])))
    found = distinct_in_ranges(spark.createDataFrame(events, "key long, at long, previous long, thing long"),
                               spark.createDataFrame(ranges, "key long, id long, low long, high long"), "key")
    found = {(r["key"], r["id"]): r["distinct"] for r in found.collect()}
    expected = {(key, number): len({e[3] for e in events if e[0] == key and low <= e[1] <= high})
                for key, number, low, high in ranges}
    assert {k: found.get(k, 0) for k in expected} == expected


def test_ranks_of_values_that_are_not_known(spark):
    rows = spark.createDataFrame([("b", True), ("b", False), ("d", True), ("a", False), ("c", False), ("e", False), (None, True)],
                                 "value string, known boolean").repartition(5)
    found = {r["value"]: r["place"] for r in ranks_among(rows, "value", "known", "place").collect()}
    assert found == {"a": 0, "b": 0, "c": 1, "d": 1, "e": 2}
