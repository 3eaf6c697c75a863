"""Each query against its reference SQL in DuckDB, over the table copy with dirty rows."""

import os

import pytest

from ecomlens.plans import  recommendation
from oracle import compare_query, duck

# Among equal-time repeated carts any one may stay, so its other columns are open.
OPEN_COLUMNS = {"dedupe_carts": ["event_time", "event_type", "product_id", "user_id", "user_session"]}


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def con(odd):
    return duck(odd)


def test_hybrid_scores_match_reference_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    problems = compare_query(recommendation.hybrid_scores(spark, folder),
                             duck(folder).sql(recommendation.HYBRID_SCORES_SQL))
    assert not problems, "\n".join(problems)
