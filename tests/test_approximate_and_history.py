"""Jobs without an exact SQL statement: checked by bounds, brute force or round trips."""

from __future__ import annotations

import math
import os
import uuid
from decimal import Decimal

from staymart import jobs
from staymart.plans import history, market
from staymart.sources.tables import LISTINGS_COLUMNS
from tests.compare import duck


def test_approx_distinct_within_bounds(spark, sf001):
    got = {(r.city, r.year, r.month): (r.rows, r.listings) for r in jobs.approx_distinct_listings(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT city, year(d), month(d), count(*), count(DISTINCT listing_id) FROM (SELECT city, listing_id, "
        "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d "
        "FROM calendar) WHERE d IS NOT NULL GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    close = 0
    for city, y, m, rows, listings in exact:
        g_rows, g_listings = got[(city, y, m)]
        assert g_rows == rows
        err = abs(g_listings - listings) / listings
        assert err <= 0.15
        close += err <= 0.05
    assert close >= 0.95 * len(exact)


def test_approx_quantiles_rank_bound(spark, sf001):
    listings = jobs._listing_level(spark, sf001)
    groups = {}
    for r in listings.where("price IS NOT NULL").select("city", "room_type", "price").collect():
        groups.setdefault((r.city, r.room_type), []).append(r.price)
    for r in market.approx_price_quantiles(listings).collect():
        values = sorted(groups[(r.city, r.room_type)])
        n = len(values)
        assert r.listings == n
        for q, got in ((10, r.p10), (50, r.p50), (90, r.p90)):
            target = math.ceil(q / 100 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_sample_reproducible_and_sized(spark, sf001):
    listings = jobs._listing_level(spark, sf001)
    a = {(r.city, r.id) for r in market.stratified_listing_sample(listings, seed=3).collect()}
    b = {(r.city, r.id) for r in market.stratified_listing_sample(listings.repartition(5), seed=3).collect()}
    assert a == b
    sizes = {}
    for r in listings.groupBy("city").count().collect():
        sizes[r.city] = r["count"]
    rows = market.stratified_listing_sample(listings, seed=3).collect()
    assert len(rows) == len({(r.city, r.id) for r in rows})
    for city, n in sizes.items():
        k = sum(1 for r in rows if r.city == city)
        assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def listing_rows(spark, rows):
    """Made-up listings rows: dicts of the columns that matter, the rest NULL."""
    out = []
    for values in rows:
        full = dict.fromkeys(LISTINGS_COLUMNS)
        full.update(values)
        out.append(tuple(full[c] for c in LISTINGS_COLUMNS))
    return spark.createDataFrame(out, ", ".join(f"{c} string" for c in LISTINGS_COLUMNS))


def test_duplicate_groups_are_key_classes(spark):
    base = dict(city="A", host_id="7", room_type="Private room", scrape_id="1", last_scraped="2024-09-01")
    df = listing_rows(spark, [
        dict(base, id="5", latitude="47.1234", longitude="3.2000"),
        dict(base, id="3", latitude="47.12349", longitude="3.20001"),
        dict(base, id="9", latitude="47.1236", longitude="3.2000"),
        dict(base, id="4", latitude="47.1234", longitude="3.2000", room_type="Shared room"),
        dict(base, id="8", latitude="47.1234", longitude="3.2000", host_id=None),
    ])
    from staymart.plans import clean

    got = sorted(tuple(r) for r in market.duplicate_listing_groups(clean.listing_level(df)).collect())
    assert got == [("A", 3, 3, 2), ("A", 5, 3, 2)]


def test_change_log_and_replayed_upsert(spark):
    first = dict(city="A", id="1", scrape_id="1", last_scraped="2024-09-01", price="$10.00", room_type="Private room")
    second = dict(first, scrape_id="2", last_scraped="2024-12-01", price="$12.00", number_of_reviews="3")
    df = listing_rows(spark, [first, second, second])
    log = sorted((r.column_name, r.old_value, r.new_value) for r in history.listing_change_log(df).collect())
    assert log == [("number_of_reviews", None, "3"), ("price", "$10.00", "$12.00")]

    root = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"upsert-{uuid.uuid4().hex[:8]}")
    table = f"current_{uuid.uuid4().hex[:8]}"
    history.merge_latest(spark, table, listing_rows(spark, [first]), root)
    history.merge_latest(spark, table, listing_rows(spark, [second]), root)
    state = history.merge_latest(spark, table, listing_rows(spark, [second, first]), root)
    rows = state.collect()
    assert len(rows) == 1 and rows[0].price == "$12.00"


def test_host_history_versions(spark):
    rows = [
        dict(city="A", id="1", host_id="7", host_name="Ann", host_is_superhost="f", scrape_id="1", last_scraped="2024-09-01"),
        dict(city="A", id="2", host_id="7", host_name="Ann", host_is_superhost="f", scrape_id="1", last_scraped="2024-10-01"),
        dict(city="A", id="1", host_id="7", host_name="Ann", host_is_superhost="t", scrape_id="2", last_scraped="2024-11-01"),
        dict(city="A", id="2", host_id="7", host_name="Ann", host_is_superhost="f", scrape_id="3", last_scraped="2024-12-01"),
    ]
    got = [(r.host_is_superhost, str(r.valid_from), str(r.valid_to), r.is_current)
           for r in history.host_history(listing_rows(spark, rows)).orderBy("valid_from").collect()]
    assert got == [(0, "2024-09-01", "2024-11-01", False), (1, "2024-11-01", "2024-12-01", False),
                   (0, "2024-12-01", "None", True)]


def test_revenue_is_exact_decimal(spark, sf001):
    rows = jobs.revenue_estimate(spark, sf001).limit(5).collect()
    assert all(isinstance(r.revenue, Decimal) for r in rows)


def test_host_history_merged_by_scrape_day_equals_one_shot(spark, sf001):
    from staymart.sources.tables import RawTables

    listings = RawTables(spark, sf001).listings
    root = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"host-history-{uuid.uuid4().hex[:8]}")
    days = sorted(r.last_scraped for r in listings.select("last_scraped").distinct().collect())
    for day in [*days[::-1], days[0]]:
        state = history.merge_host_history(spark, root, listings.where(listings.last_scraped == day), day)
    want = history.host_history(listings)
    assert state.exceptAll(want).count() == 0 and want.exceptAll(state).count() == 0


def test_host_history_of_a_scrape_day_split_over_batches(spark):
    row = dict(city="A", host_id="7", scrape_id="1", last_scraped="2024-09-01")
    first = listing_rows(spark, [dict(row, id="1", host_name="Ann"), dict(row, id="2", host_name="Bob"), dict(row, id="3", host_name="Bob")])
    second = listing_rows(spark, [dict(row, id="4", host_name="Ann"), dict(row, id="5", host_name="Ann")])
    root = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"host-history-{uuid.uuid4().hex[:8]}")

    def names(batch, batch_id):
        return [r.host_name for r in history.merge_host_history(spark, root, batch, batch_id).collect()]

    assert names(first, "first") == ["Bob"]
    assert names(second, "second") == ["Ann"]
    assert names(first, "first") == ["Ann"]  # counted once, not twice
    assert names(second.limit(0), "second") == ["Bob"]
