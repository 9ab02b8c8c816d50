"""Weights of the panel: totals of the audience, and no weights where none exist."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from usagelens.operators.panel import balance, panel_weights, user_traits
from usagelens.plans import jobs
from usagelens.sources.tables import read_categories

PEOPLE = "user_id long, band string, gender string, main_category string"


def test_members_add_up_to_the_audience(spark, small_dir):
    rows = jobs.panel_weights(spark, small_dir).collect()
    people = user_traits(jobs.union_shards(spark, small_dir), read_categories(spark, small_dir)).collect()
    assert len({r.user_id for r in rows}) == len(rows) > 0
    segments, favourites = {(r.band, r.gender) for r in rows}, {r.main_category for r in rows}
    people = [p for p in people if (p.band, p.gender) in segments and p.main_category in favourites]
    for trait in (lambda r: (r.band, r.gender), lambda r: r.main_category):
        want, found = Counter(map(trait, people)), Counter()
        for r in rows:
            found[trait(r)] += r.weight
        assert set(want) <= set(found) and all(v == pytest.approx(want[k], rel=1e-5) for k, v in found.items())


def test_small_panel(spark):
    members = spark.createDataFrame([(1, "a", "F", "x"), (2, "a", "F", "y"), (3, "b", "M", "x"), (4, "b", "M", "y")], PEOPLE)
    audience = spark.createDataFrame([(i, "a", "F", "x") for i in range(6)] + [(7, "b", "M", "y"), (8, "b", "M", "x")]
                                     + [(9, "c", "F", "x"), (10, "a", "F", "z")], PEOPLE)
    found = {r.user_id: r.weight for r in panel_weights(members, audience).collect()}
    assert found == pytest.approx({1: 5.25, 2: 0.75, 3: 1.75, 4: 0.25})
    assert panel_weights(members.limit(0), audience).count() == 0
    assert {r.weight for r in panel_weights(members, audience.limit(0)).collect()} == {0.0}


def test_no_weights_exist():
    with pytest.raises(ValueError):
        balance(np.eye(2), np.array([1.0, 2.0]), np.array([2.0, 1.0]), rounds=50)


def test_favourite_category(spark):
    columns = "user_id long, age_gender string, application string, time_spent int"
    activity = spark.createDataFrame([
        (1, "30-F", "chess", 50), (1, "30-F", "maps", 50), (1, "30-F", "maps", 9999), (2, "30-F", "chess", None),
        (3, None, "chess", 5), (None, "30-F", "chess", 5), (4, "30-h", "other", 5), (5, "30-H", "chess", 0)], columns)
    lookup = spark.createDataFrame([("chess", "play"), ("maps", "go"), ("other", None)], "application string, category string")
    assert {tuple(r) for r in user_traits(activity, lookup).collect()} == {
        (1, "26-35 ans", "F", "go"), (5, "26-35 ans", "M", "play")}
