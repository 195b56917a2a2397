"""Gaps, investment groups and feature correlations against brute force over random rows."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from staymart.plans import clean, insights, market
from staymart.sources.tables import CALENDAR_COLUMNS, LISTINGS_COLUMNS
from tests import fixtures

ONE = datetime.timedelta(days=1)


@pytest.fixture(scope="module")
def raw(spark):
    """Made-up listings and calendars with gaps of all lengths, holes and missing prices."""
    chance = random.Random(5)
    listings, calendar = [], []
    for number in range(1, 90):
        city = "A" if number % 3 else "B"
        row = dict.fromkeys(LISTINGS_COLUMNS)
        row.update(
            city=city, id=str(number), scrape_id="1", last_scraped="2024-02-01", host_id=str(number % 7 + 1), room_type=chance.choice(["Private room", "Shared room", None]),
            neighbourhood_cleansed=chance.choice(["Centrum", "Haven"] if city == "A" else ["Centrum", "Park"]), price=chance.choice([None, "$99.99", "$100.00", "$33.33"]),
            accommodates=str(chance.randint(1, 6)), beds=chance.choice([None, "1", "2.0", "3"]), bedrooms="1" if city == "A" else chance.choice(["1", "2"]),
            bathrooms_text=chance.choice([None, "1.5 shared baths", "Half-bath", "2 baths", "Shared half-bath", "bath"]), amenities=chance.choice([None, "[]", '["Wifi", "Oven"]', '["Wifi"]']),
            number_of_reviews=str(chance.randint(0, 40)), review_scores_rating=chance.choice([None, "4.5", "3.25", "5.0"]),
        )
        listings.append(tuple(row[name] for name in LISTINGS_COLUMNS))
        day, free = datetime.date(2024, 2, 20), True
        for _ in range(60):
            day += ONE * (1 + (chance.random() < 0.03))
            free ^= chance.random() < 0.35
            row = dict.fromkeys(CALENDAR_COLUMNS)
            row.update(city=city, listing_id=str(number), date=day.isoformat(), available="t" if free else "f", minimum_nights=chance.choice([None, "0", "1", "2", "3", "7"]))
            row.update(adjusted_price=chance.choice([None, "$50.00", "$66.67", "$120.10"]))
            calendar.append(tuple(row[name] for name in CALENDAR_COLUMNS))
    text = lambda names: ", ".join(f"{name} string" for name in names)
    return spark.createDataFrame(listings, text(LISTINGS_COLUMNS)), spark.createDataFrame(calendar, text(CALENDAR_COLUMNS))


@pytest.fixture(scope="module")
def model(spark, raw):
    return clean.CleanModel(*raw, fixtures.shapes(spark))


@pytest.fixture(scope="module")
def days(model):
    return model.table().collect()


def price_of(day):
    return day["adjusted_price"] if day["adjusted_price"] is not None else day["price"]


def test_gaps_equal_trying_every_stay(model, days):
    by_listing = defaultdict(dict)
    for day in days:
        by_listing[day["city"], day["listing_id"]][day["date"]] = day
    want = []
    for (city, listing), calendar in by_listing.items():
        for start, first in calendar.items():
            before = calendar.get(start - ONE)
            if not first["available"] or before is None or before["available"]:
                continue
            gap = [first]
            while (after := calendar.get(gap[-1]["date"] + ONE)) and after["available"]:
                gap.append(after)
            fits = any(max(1, day["minimum_nights"] or 1) <= len(gap) - i for i, day in enumerate(gap))
            if after and not fits:
                missed = sum(price_of(day) or 0 for day in gap)
                want.append((city, listing, first["host_id"], start, gap[-1]["date"], len(gap), missed))
    got = [tuple(row) for row in insights.unbookable_nights(model).collect()]
    assert sorted(got) == sorted(want) and len(want) > 50


def test_opportunities_equal_exact_fractions(model, days):
    groups, cities = defaultdict(list), defaultdict(list)
    for day in days:
        groups[day["city"], day["neighbourhood"], day["room_type"]].append(day)
        cities[day["city"]].append(day)

    def earned(rows):
        return sum((Fraction(price_of(day) or 0) for day in rows if not day["available"]), Fraction(0)) / len(rows)

    yields = {group: earned(rows) for group, rows in groups.items()}
    got = {(row["city"], row["neighbourhood"], row["room_type"]): row for row in insights.investment_opportunities(model).collect()}
    assert got.keys() == groups.keys() and any(group[2] is None for group in groups)
    for group, rows in groups.items():
        row, sold = got[group], [day for day in rows if not day["available"]]
        priced = [float(price_of(day)) for day in sold if price_of(day) is not None]
        months = defaultdict(list)
        for day in rows:
            months[day["date"].month].append(day)
        assert (row["listings"], row["days"]) == (len({day["listing_id"] for day in rows}), len(rows))
        assert row["rank"] == 1 + sum(other > yields[group] for name, other in yields.items() if name[0] == group[0])
        numbers = [len(sold) / len(rows), np.mean(priced), yields[group], min(map(earned, months.values())), yields[group] / earned(cities[group[0]])]
        assert [row[c] for c in ("occupancy", "night_price", "day_yield", "weakest_month_yield", "yield_index")] == pytest.approx(list(map(float, numbers)))


def test_close_and_equal_ratios_are_told_apart(spark):
    rows = [(10**17, 3 * 10**8), (2 * 10**17, 6 * 10**8), (10**17 + 1, 3 * 10**8), (1, 999_999_999), (1, 999_999_998), (0, 7)]
    table = spark.createDataFrame(rows, "n long, d long")
    keys = [tuple(row["key"]) for row in table.select(insights.exact_ratio(table["n"], table["d"]).alias("key")).collect()]
    exact = [Fraction(n, d) for n, d in rows]
    assert all((a < b) == (x < y) and (a == b) == (x == y) for a, x in zip(keys, exact) for b, y in zip(keys, exact))


def test_correlations_equal_numpy(raw):
    listings = clean.listing_level(raw[0])
    values = defaultdict(list)
    for row in listings.collect():
        text = row["bathrooms_text"]
        baths = {None: None, "1.5 shared baths": 1.5, "Half-bath": 0.5, "2 baths": 2.0, "Shared half-bath": 0.5, "bath": None}[text]
        known = {**row.asDict(), "amenities": None if row["amenities"] is None else len(row["amenities"]), "bathrooms": baths}
        values[row["city"]].append([np.nan if known[name] is None else float(known[name]) for name in market.FEATURES])
    got = market.feature_correlations(listings).collect()
    assert len(got) == 2 * 91 and market.FEATURES == sorted(market.FEATURES)
    for row in got:
        columns = np.array(values[row["city"]])[:, [market.FEATURES.index(row["feature_a"]), market.FEATURES.index(row["feature_b"])]]
        both = columns[~np.isnan(columns).any(axis=1)]
        assert row["listings"] == len(both)
        if len(both) < 2 or (both == both[0]).all(axis=0).any():
            assert row["correlation"] is None
        else:
            assert row["correlation"] == pytest.approx(np.corrcoef(both.T)[0, 1])
