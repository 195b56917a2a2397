"""Silver, the star schema and the clean table on the hand-sized fixture."""

from __future__ import annotations

import pytest

from staymart.plans import clean, silver
from tests import fixtures


@pytest.fixture(scope="module")
def raw(spark):
    return fixtures.listings(spark), fixtures.calendar(spark), fixtures.shapes(spark)


@pytest.fixture(scope="module")
def silver_rows(raw):
    listings, calendar, shapes = raw
    return silver.build_silver(listings, calendar, silver.build_boundaries(shapes))


def test_silver_keeps_repeats_and_drops_unmatched(silver_rows):
    assert silver_rows.count() == 9
    assert set(silver_rows.columns) >= {"geometry_wkt", "available", "host_is_superhost"}
    flags = {(r.listing_id, r.host_is_superhost) for r in silver_rows.collect()}
    assert ("7", 0) in flags


def test_clean_table_one_row_per_listing_day(raw):
    table = clean.CleanModel(*raw).table()
    rows = table.collect()
    assert len(rows) == 5
    keys = [(r.city, r.listing_id, r.date) for r in rows]
    assert len(set(keys)) == len(keys)
    conflicting = [r for r in rows if r.listing_id == 2]
    assert len(conflicting) == 1 and conflicting[0].available == 0
