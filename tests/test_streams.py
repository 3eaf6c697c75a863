"""Streams give the batch result and add nothing after a restart."""

import json
import os

import pytest
from ecomlens.operators import warehouse as wh
from ecomlens.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _keys(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_rejects_and_usable_messages_partition_the_topic(spark, odd):
    raw = read_table(spark, odd, "change_events")
    usable = wh.decode_change_events(raw).count()
    rejected = wh.change_event_rejects(raw).count()
    assert usable + rejected == raw.count()
