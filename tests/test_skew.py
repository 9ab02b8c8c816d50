"""Hot keys: one merge key, one application and one group of copies each hold
a third of the rows; results must still be exact."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from helpers import bag

from usagelens.operators.activity import latest_versions, upsert
from usagelens.operators.prepare import clean_activity, hourly_means
from usagelens.schemas import ACTIVITY_SCHEMA, DELIVERED_ACTIVITY_SCHEMA

UTC = dt.timezone.utc


def _skewed_rows(n=3000, seed=11):
    """Made-up deliveries: a third are versions of one key, a third exact copies."""
    rnd = random.Random(seed)
    t0 = dt.datetime(2025, 10, 1, tzinfo=UTC)
    hot_key = (t0, 7, "HotApp")
    rows = []
    for i in range(n):
        r = t0 + dt.timedelta(minutes=rnd.randrange(10_000))
        if i % 3 == 0:
            rows.append((*hot_key[:2], "30-M", hot_key[2], rnd.randrange(100), 1, 1, 0, r))
        elif i % 3 == 1:
            rows.append((t0, 8, "31-F", "HotApp", 5, 1, 1, 0, t0))
        else:
            ts = t0 + dt.timedelta(hours=rnd.randrange(48))
            rows.append((ts, rnd.randrange(50), f"{rnd.randrange(15, 60)}-F",
                         rnd.choice(["HotApp", "A", "B"]), rnd.randrange(100), 1, 1, 0, r))
    return rows


def test_latest_version_with_a_hot_key_and_hot_copies(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, DELIVERED_ACTIVITY_SCHEMA).repartition(6)
    got = bag(latest_versions(df.withColumn("_priority", F.lit(0))).collect())
    best = {}
    for r in rows:
        k = r[0], r[1], r[3]
        best[k] = max(best.get(k, r[8]), r[8])
    want = bag({r for r in rows if r[8] == best[(r[0], r[1], r[3])]})
    assert got == want
    assert bag(upsert(df, df.limit(0)).collect()) == want


def test_hourly_means_with_a_hot_application(spark):
    rows = [r[:8] for r in _skewed_rows()]
    df = spark.createDataFrame(rows, ACTIVITY_SCHEMA).repartition(6)
    got = {(r.timestamp, r.gender, r.age, r.application): r.mean_time_spent
           for r in hourly_means(clean_activity(df)).collect()}
    sums = defaultdict(lambda: [0, 0])
    for ts, _, ag, app, t, *_ in rows:
        age, code = ag.split("-")
        key = (ts.replace(tzinfo=None), {"m": "M", "H": "M", "f": "F"}.get(code, code),
               int(age), app)
        sums[key][0] += t
        sums[key][1] += 1
    want = {k: s / c for k, (s, c) in sums.items()}
    got = {(k[0].replace(tzinfo=None), *k[1:]): v for k, v in got.items()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
