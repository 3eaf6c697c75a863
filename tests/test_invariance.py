"""Results must not depend on partitions, time zone or the layout of tables; odd messages are told apart."""

import json
import os

import pytest

from ecomlens.functions.numbering import sorted_ranks
from ecomlens.operators import recommend, warehouse


def test_factors_do_not_depend_on_partitions_and_ids_may_be_long(spark):
    big = 1 << 40
    rows = [(big + u, big * 3 + p, float((u * 7 + p * 3) % 5) / 2 + 0.1) for u in range(30) for p in range(12)
            if (u + p) % 3]
    matrix = spark.createDataFrame(rows, "user_id long, product_id long, interaction double")
    found = []
    for partitions in (1, 8):
        recommender, _, _ = recommend.train_recommender(matrix.repartition(partitions), rank=4)
        found.append({r["product_id"]: r["factors"] for r in recommend.item_factors(recommender).collect()})
    assert found[0].keys() == found[1].keys() == {big * 3 + p for p in range(12)}
    for product, factors in found[0].items():
        assert factors == pytest.approx(found[1][product], abs=1e-4)


def test_ranks_count_smaller_values(spark):
    values = [None, "é", "a", "B", "a", "z", ""]
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(3)
    ranks = {r["v"]: r["n"] for r in sorted_ranks(df, "v", "n").collect()}
    assert ranks == {v: i for i, v in enumerate(sorted({v for v in values if v is not None}))}


def test_messages_are_parsed_strictly(spark):
    """Made-up messages, some deliberately corrupted."""
    good = {"event_time": 1569888004000000, "price": 2.5, "user_session": "s", "brand": "x"}

    def message(**changes):
        return json.dumps({"schema": {}, "payload": good | changes})

    values = {
        "plain": (message(), None),
        "exponent": (message().replace("1569888004000000", "1.569888004E15"), None),
        "number as brand": (message(brand=5), None),
        "object as brand": (message(brand={"a": 1}), None),
        "single quotes": (message().replace('"', "'"), "malformed"),
        "text after": (message() + " x", "malformed"),
        "two objects": (message() + "," + message(), "malformed"),
        "list": ("[1]", "malformed"),
        "payload is text": ('{"payload": "a"}', "malformed"),
        "price as text": (message(price="NaN"), "bad_type"),
        "no session": (message(user_session=None), "null_session"),
        "null": (None, "null_value"),
    }
    raw = spark.createDataFrame([(i, 0, v) for i, (v, _) in enumerate(values.values())],
                                "msg_offset long, msg_partition int, value string")
    reasons = {r["msg_offset"]: r["reason"] for r in warehouse.parse_change_events(raw).collect()}
    assert {name: reasons[i] for i, name in enumerate(values)} == {name: why for name, (_, why) in values.items()}
    brands = {r["msg_offset"]: r["brand"] for r in warehouse.decode_change_events(raw).collect()}
    assert brands == {0: "x", 1: "x", 2: "other", 3: "other"}
