"""Declared schemas of every input and message format.

Nothing is inferred: each source is read with one of these, so a change in
the exports fails loudly instead of silently retyping a column.
"""

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Monthly clickstream export, as written by the site.
CLICKSTREAM = _struct(
    ("event_time", _S), ("event_type", _S), ("product_id", _L), ("category_id", _L),
    ("category_code", _S), ("brand", _S), ("price", _D), ("user_id", _L),
    ("user_session", _S))

# Clickstream after parsing: event_time is a UTC timestamp.
EVENTS = _struct(
    ("event_time", T.TimestampType()), ("event_type", _S), ("product_id", _L),
    ("category_id", _L), ("category_code", _S), ("brand", _S), ("price", _D),
    ("user_id", _L), ("user_session", _S))

CAMPAIGN_FLAGS = [f"campion_{i}" for i in range(1, 6)]

# Campaign extract of the shop database.
CAMPAIGN_EVENTS = _struct(
    ("event_time", _S), ("event_type", _S), ("price", _D), ("user_id", _L),
    ("user_session", _S), *[(c, _I) for c in CAMPAIGN_FLAGS],
    ("start_date", _S), ("used_discount", _I))

# Messages of the transaction change-capture topic.
CHANGE_EVENTS = _struct(
    ("msg_offset", _L), ("msg_partition", _I), ("msg_key", _S),
    ("msg_time", T.TimestampType()), ("value", _S))

# Payload of one change message; field names follow the shop database.
CHANGE_PAYLOAD = _struct(
    ("event_time", _L), ("event_type", _S), ("product_id", _L), ("category_id", _L),
    ("category_code", _S), ("brand", _S), ("price", _D), ("revenue", _D),
    ("user_id", _I), ("user_session", _S), ("first_name", _S), ("last_name", _S),
    ("email", _S), ("phone_number", _S), ("country", _S), ("city", _S),
    ("gender", _S), ("age", _I), ("start_date", _I),
    *[(c, _I) for c in CAMPAIGN_FLAGS], ("used_discount", _I))

CHANGE_ENVELOPE = _struct(("payload", CHANGE_PAYLOAD))

# Labelled churn rows.
CHURN_TRAINING = _struct(
    ("row_index", _L), ("event_time", _S), ("event_type", _S), ("product_id", _L),
    ("category_id", _L), ("category_code", _S), ("brand", _S), ("price", _D),
    ("user_id", _L), ("user_session", _S), ("month", _I), ("churn_1", _I),
    ("churn_2", _I))

# Messages of the recommendations topic.
REC_MESSAGES = _struct(
    ("msg_offset", _L), ("msg_partition", _I), ("msg_time", T.TimestampType()),
    ("value", _S))

RECOMMENDATION_ITEM = _struct(("product_id", _L), ("rating", _D))
RECOMMENDATION_MESSAGE = _struct(
    ("user_id", _L), ("recommendations", T.ArrayType(RECOMMENDATION_ITEM, True)))

TABLE_SCHEMAS = {
    "clickstream": CLICKSTREAM,
    "campaign_events": CAMPAIGN_EVENTS,
    "change_events": CHANGE_EVENTS,
    "churn_training": CHURN_TRAINING,
    "rec_messages": REC_MESSAGES,
}
