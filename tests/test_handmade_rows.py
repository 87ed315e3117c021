"""Decoders, rule documents, incidents and stored tables on a few rows made up
for the test, with expected rows written by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tripwire.plans import incidents, rule_docs
from tripwire.sources import topics

NINE = dt.datetime(2026, 3, 2, 9)


def at(minutes):
    return NINE + dt.timedelta(minutes=minutes)


def records(spark, topic, values):
    rows = [(topic, 0, i, None if v is None else v.encode(), NINE) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary, timestamp timestamp")


def order(**fields):
    return json.dumps({"orderId": "o", "userId": "7", "orderTime": "2026-03-02T09:00:00.000Z"} | fields)


@pytest.mark.parametrize("value, accepted", [
    (order(), True),
    (order(userId=7), True),
    (order(userId=" 7 "), True),
    (order(orderTime=1772442000000), True),
    (order(orderTime="2026-03-02 09:00:00"), True),
    (order(orderTime="2026-03-02T17:00:00+08:00"), True),
    (order(orderTime="1772442000000"), False),
    (order(orderTime=None), False),
    (order(orderId=12), False),
    (order(orderId={"id": "o"}), False),
    (order(orderId=""), False),
    (order(userId="seven"), False),
    (order() + " trailing", False),
    (order() + order(), False),
    (order()[:-5], False),
    ("[" + order() + "]", False),
    ("null", False),
    ("", False),
    (None, False)])
def test_orders_are_decoded_by_json_type(spark, value, accepted):
    decoded = topics.decode_orders(records(spark, "user_orders", [value]))
    rows, rejects = decoded.rows.collect(), decoded.rejects.collect()
    assert (len(rows), len(rejects)) == ((1, 0) if accepted else (0, 1))
    if accepted:
        assert (rows[0].order_id, rows[0].user_id, rows[0].order_time) == ("o", 7, NINE)


WINDOW = {"windowSizeMs": 1800000, "slideIntervalMs": 300000, "watermarkDelayMs": 0, "groupByKey": "user_id",
          "eventTimeField": "event_time", "source": "click_lines", "eventType": "click", "minCount": 2}
STATE = {"groupByKey": "user_id", "stateType": "list", "source": "click_lines", "stateSizeLimit": 3,
         "stateTimeoutMs": 300000}


def document(name="r", window=None, state=None):
    return {"name": name, "windowRules": [WINDOW | (window or {})], "stateRules": [STATE | (state or {})]}


def rule_table(spark, bodies):
    return spark.createDataFrame([(i, "f", b if isinstance(b, str) else json.dumps(b), NINE) for i, b in enumerate(bodies)],
                                 "doc_id bigint, file_name string, body string, loaded_at timestamp")


def clicks(spark, rows):
    return spark.createDataFrame([(u, s, a, None if m is None else at(m)) for u, s, a, m in rows],
                                 "user_id bigint, session_id string, action string, event_time timestamp")


def test_state_rules_report_when_their_size_is_reached(spark):
    events = clicks(spark, [(1, "a", "view", 0), (1, "a", "view", 5), (1, "a", "click", 10), (1, "a", "view", 16)])
    documents = [document("count", state={"condition": "SIZE>= 3"}), document("default"),
                 document("distinct", state={"stateType": "distinct"}),
                 document("beyond the limit", state={"condition": "size >= 4"}),
                 document("no limit", state={"stateType": "session", "condition": "size >= 4", "stateTimeoutMs": 360000}),
                 document("other condition", state={"condition": "size < 4"})]
    active = rule_docs.active_state_rules(rule_table(spark, documents))
    got = {(r.rule_name, r.state_key, r.first_event, r.events, r.met_at)
           for r in rule_docs.evaluate_state_rules(events, active).collect()}
    # Gaps of exactly five minutes keep an episode; the last view comes after six.
    assert got == {("count", "1", at(0), 3, at(10)), ("default", "1", at(0), 3, at(5)),
                   ("distinct", "1", at(0), 3, at(10)), ("no limit", "1", at(0), 4, at(16))}


def test_overlapping_alerts_are_one_incident_and_touching_ones_two(spark):
    alerts = spark.createDataFrame([(1, at(m), at(m + 30), ips) for m, ips in [
        (0, ["b"]), (25, ["a", "b"]), (55, ["c"])]],
        "user_id bigint, window_start timestamp, detection_time timestamp, ip_addresses array<string>")
    orders = spark.createDataFrame([(1, at(m)) for m in (0, 29, 54, 55, 84, 85)], "user_id bigint, order_time timestamp")
    got = [tuple(r) for r in incidents.merge_alerts(alerts, orders).orderBy("incident_start").collect()]
    assert got == [(1, at(0), at(30), at(55), 2, 3, 2, ["a", "b"]), (1, at(55), at(85), at(85), 1, 2, 1, ["c"])]


def test_orders_after_a_new_address(spark):
    logins = spark.createDataFrame([(1, ip, at(m), 0, i) for i, (ip, m) in enumerate([
        ("a", 0), ("b", 10), ("b", 60), ("c", 35), (None, 36)])],
        "user_id bigint, ip string, login_time timestamp, partition int, offset bigint")
    orders = spark.createDataFrame([(str(m), 1, at(m), 1, "EUR") for m in (5, 10, 34, 40, 65, 66)],
                                   "order_id string, user_id bigint, order_time timestamp, amount int, currency string")
    got = {(r.order_id, r.ip, r.known_ips) for r in incidents.orders_after_new_address(orders, logins).collect()}
    assert got == {("10", "b", 1), ("34", "b", 1), ("40", "c", 2), ("65", "c", 2)}
