"""Data checks and spatial summaries on made-up rows, with results worked out by hand."""

from __future__ import annotations

from staymart.plans import clean, geo, market
from tests import fixtures
from tests.test_approximate_and_history import listing_rows


def test_located_elsewhere_outside_and_density(spark):
    base = dict(city="A", neighbourhood_cleansed="Centrum", scrape_id="1", last_scraped="2024-09-01")
    listings = clean.listing_level(listing_rows(spark, [
        dict(base, id="1", longitude="0.5", latitude="0.5"),
        dict(base, id="2", longitude="2.5", latitude="0.5"),
        dict(base, id="3", longitude="9.0", latitude="9.0"),
        dict(base, id="4"),
        dict(base, id="5", longitude="2.25", latitude="0.25", neighbourhood_cleansed="Haven"),
    ]))
    shapes = fixtures.shapes(spark)
    located = geo.locate_listings(listings, shapes)
    mismatch = {tuple(r) for r in geo.neighbourhood_mismatch(located, listings).collect()}
    assert mismatch == {("A", "Centrum", 4, 1, 1, 0.5), ("A", "Haven", 1, 0, 0, 0.0)}
    density = {tuple(r) for r in geo.neighbourhood_density(located, shapes).collect()}
    assert density == {
        ("A", "Centrum", 1.0, 1, 1.0), ("A", "Haven", 1.0, 2, 2.0), ("A", "Empty", 1.0, 0, 0.0),
        ("B", "Centrum", 1.0, 0, 0.0), ("B", "Park", 1.0, 0, 0.0),
    }


def test_amenity_prices_with_and_without(spark):
    base = dict(city="A", scrape_id="1", last_scraped="2024-09-01")
    listings = clean.listing_level(listing_rows(spark, [
        dict(base, id="1", price="$100.00", amenities='["Wifi", " Pool "]'),
        dict(base, id="2", price="$50.00", amenities='["Wifi", "Wifi"]'),
        dict(base, id="3", price="$30.00", amenities="[]"),
        dict(base, id="4", amenities='["Wifi"]'),
        dict(base, id="5", price="$900.00", amenities="['Wifi']"),
    ]))
    got = {tuple(r) for r in market.amenity_price_lift(listings).collect()}
    assert got == {("Wifi", 2, 75.0, 30.0, 1.5), ("Pool", 1, 100.0, 40.0, 1.5)}
