"""Ranks of locations and distinct pairs over date ranges, against direct calculation."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from farebox.functions.time import date_of
from farebox.operators.network import flow_rank
from farebox.plans import monitoring
from farebox.plans.tables import curated_trips
from tests.rows import trip, trips_df


def ranks_by_matrix(pairs: Counter, damping: float) -> dict[int, float]:
    """The same scores from the linear equations that they solve."""
    places = sorted({p for pair in pairs for p in pair})
    moves = np.zeros((len(places), len(places)))
    for (a, b), n in pairs.items():
        moves[places.index(b), places.index(a)] = n
    total = moves.sum(axis=0)
    moves = np.where(total > 0, moves / np.maximum(total, 1), 1 / len(places))
    scores = np.linalg.solve(np.eye(len(places)) - damping * moves, np.full(len(places), (1 - damping) / len(places)))
    return dict(zip(places, scores.tolist(), strict=True))


@pytest.mark.parametrize("damping", [0.85, 0.3])
def test_flow_rank_solves_its_equations(spark, damping):
    # Location 4 has no pickup, 5 no dropoff, and 6 and 7 only each other.
    pairs = Counter({(1, 2): 3, (2, 1): 1, (2, 3): 2, (3, 3): 1, (3, 4): 5, (5, 1): 2, (6, 7): 1, (7, 6): 1})
    rides = [trip(PULocationID=a, DOLocationID=b) for (a, b), n in pairs.items() for _ in range(n)]
    rides += [trip(PULocationID=None), trip(DOLocationID=None), trip(PULocationID=None, DOLocationID=None)]
    found = flow_rank(trips_df(spark, rides), damping).collect()
    expected = ranks_by_matrix(pairs, damping)
    assert {r.LocationID: r.score for r in found} == pytest.approx(expected, abs=1e-5)
    assert sum(r.pickups for r in found) == sum(r.dropoffs for r in found) == sum(pairs.values())
    in_order = sorted(found, key=lambda r: (-r.score, r.LocationID))
    assert [r["rank"] for r in in_order] == list(range(1, 8))


def test_flow_rank_of_no_trips_is_empty(spark):
    assert flow_rank(trips_df(spark, [trip(PULocationID=None)])).collect() == []


def test_distinct_pairs_of_any_range(spark, sf001):
    trips = curated_trips(spark, sf001).select(date_of().alias("date"), "PULocationID", "DOLocationID").collect()
    months = monitoring.distinct_pairs_for_dates(spark, sf001).collect()
    own = [(dt.date(2025, 3, 5), dt.date(2025, 3, 5)), (dt.date(2025, 2, 20), dt.date(2025, 7, 3)), (dt.date(2024, 1, 1), dt.date(2024, 2, 1))]
    chosen = monitoring.distinct_pairs_for_dates(spark, sf001, own).collect()
    assert len(months) == 13 and {(r.first_date, r.last_date) for r in chosen} <= set(own[:2])
    for r in [*months, *chosen]:
        within = [t for t in trips if r.first_date <= t.date <= r.last_date]
        exact = len({(t.PULocationID, t.DOLocationID) for t in within if None not in t})
        assert r.trips == len(within)
        assert abs(r.distinct_pairs - exact) <= max(1, 0.05 * exact)
