"""Users, their segments and habits: rules that the test tables may not reach."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import bag, spark_rows
from usagelens.operators.affinity import application_affinity
from usagelens.operators.audience import active_days, audience_reach, returning_users, user_demographics
from usagelens.operators.inactivity import inactivity_risk, rightly_ordered_share, user_histories
from usagelens.operators.prepare import clean_activity
from usagelens.operators.quality import conflicting_entries, repaired_lookup
from usagelens.plans import jobs


def test_most_frequent_values_and_their_ties(spark):
    # Made-up users: ties in age and gender, no age, no gender, codes that don't count.
    rows = [(1, "30-F"), (1, "29-M"), (2, "40-H"), (2, "41-h"), (2, "41-m"), (3, "x-F"), (3, None), (4, "7-X"), (None, "9-F")]
    users = user_demographics(clean_activity(spark.createDataFrame(rows, "user_id int, age_gender string")))
    assert spark_rows(users) == bag([
        (1, 29, "26-35 ans", None, 2, 2), (2, 41, "35-45 ans", "M", 2, 3),
        (3, None, None, "F", 0, 2), (4, 7, "moins de 15 ans", None, 1, 1)])


def test_reach_counts_people_once(spark):
    activity = spark.createDataFrame([(1, "chess"), (1, "chess"), (1, "radio"), (2, "radio"), (2, "other"), (3, None)],
                                     "user_id int, application string")
    lookup = spark.createDataFrame([("chess", "fun"), ("radio", "fun"), ("chess", "fun"), ("chess", "play")],
                                   "application string, category string")
    users = spark.createDataFrame([(1, "old", "F"), (2, "old", None), (3, None, None)],
                                  "user_id int, band string, gender string")
    rows = {tuple(r[:6]): (r.users, r.segment_users) for r in audience_reach(activity, lookup, users).collect()}
    assert rows[("fun", None, None, False, True, True)] == (2, 3)
    assert rows[(None, None, None, False, True, True)] == (2, 3)
    assert rows[("play", "old", None, False, False, True)] == (1, 2)
    assert rows[(None, None, None, True, True, True)] == (3, 3)
    assert rows[(None, None, None, True, False, False)] == (1, 1)


def test_returning_across_blocks_of_days(spark):
    first = dt.date(2025, 1, 1)
    days = [0, 1, 7, 49, 55, 56, 62, 63, 111, 112, 118, 119, 200]
    rows = [(u, dt.datetime(2025, 1, 1, 12) + dt.timedelta(days=d)) for d in days for u in (1, 1, 2)]
    activity = spark.createDataFrame([*rows, (None, rows[0][1]), (1, None)], "user_id int, timestamp timestamp")
    period = (first, first + dt.timedelta(days=119))
    got = {(r.day - first).days: tuple(r)[1:] for r in returning_users(active_days(activity, period), period=period).collect()}
    count = lambda d, later: None if d + later > 119 else 2 * (d + later in days)
    assert got == {d: (2, count(d, 1), count(d, 7)) for d in days if d < 120}


def test_pairs_of_one_basket_and_no_basket(spark):
    noon = dt.datetime(2025, 1, 1, 12)
    rows = [(1, noon, a) for a in ("b", "a", "é", "b", None)] + [(2, noon, "a"), (None, noon, "b")]
    activity = spark.createDataFrame(rows, "user_id int, timestamp timestamp, application string")
    assert spark_rows(application_affinity(activity)) == bag(
        [("a", "b", 2, 1, 1, 1.0), ("a", "é", 2, 1, 1, 1.0), ("b", "é", 1, 1, 1, 2.0)])
    assert application_affinity(activity.where("user_id > 1")).count() == 0
    assert application_affinity(activity.where("false")).count() == 0


def test_lookup_entries_that_disagree_are_set_apart(spark):
    lookup = spark.createDataFrame([("Chess", "Fun"), (" chess", "fun "), ("radio", "a"), ("RADIO", "b"), ("radio", None),
                                    ("mail", None), (None, "c")], "application string, category string")
    activity = spark.createDataFrame([("CHESS",), ("CHESS",), ("radio",), ("mail",), ("new",), (None,)], "application string")
    assert spark_rows(repaired_lookup(activity, lookup)) == bag([
        ("CHESS", "chess", "fun", "matched", 2), ("radio", "radio", None, "conflict", 1),
        ("mail", "mail", None, "uncategorised", 1), ("new", "new", None, "unlisted", 1)])
    assert spark_rows(conflicting_entries(lookup)) == bag(
        [("radio", "radio", "a"), ("radio", "RADIO", "b"), ("radio", "radio", None)])


@pytest.fixture(scope="module")
def histories(spark):
    """Made-up users: those with few rows stop, and one row arrives after the cutoff."""
    cutoff = dt.datetime(2025, 11, 23, 23)
    rows = []
    for user in range(1, 201):
        n = 2 + user % 20
        times = [cutoff - dt.timedelta(hours=30 * i + 1) for i in range(n)]
        rows += [(user, t, t + dt.timedelta(minutes=30)) for t in times]
        rows += [(user, cutoff + dt.timedelta(hours=5), cutoff + dt.timedelta(hours=6))] * (n > 8)
    late = cutoff - dt.timedelta(hours=3)
    rows += [(500, late, cutoff + dt.timedelta(hours=1)), (501, None, late), (None, late, late)]
    return user_histories(spark.createDataFrame(rows, "user_id int, timestamp timestamp, received_at timestamp"))


def test_risk_orders_held_out_users(spark, histories):
    risks = inactivity_risk(histories)
    rows = risks.collect()
    assert {r.user_id for r in rows} == set(range(1, 201))
    assert all(0 <= r.risk <= 1 and r.held_out == (r.user_id % 5 == 0) for r in rows)
    held_out = [r for r in rows if r.held_out]
    pairs = [(a.risk, b.risk) for a in held_out if a.inactive for b in held_out if not b.inactive]
    share = sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs)
    assert share > 0.9
    assert rightly_ordered_share(risks.where("held_out")) == pytest.approx(share)


def test_risk_without_anything_to_learn_from(histories):
    assert {r.risk for r in inactivity_risk(histories.where("inactive")).collect()} == {1.0}
    assert {r.risk for r in inactivity_risk(histories.where("user_id % 5 = 0")).collect()} == {0.0}
    assert inactivity_risk(histories.where("false")).count() == 0


def test_held_out_users_are_ranked_well_on_the_tables(spark, data_root):
    held_out = jobs.user_inactivity_risk(spark, f"{data_root}/sf0.1").where("held_out")
    assert held_out.where("inactive").count() >= 30
    assert rightly_ordered_share(held_out) >= 0.8
