"""Approximate statistics against exact DuckDB values, with the stated error bounds."""

from storefront.operators import sketches as K
from storefront.sources.tables import load_shop
from tests.oracle import duck


def test_order_value_quantiles_within_bounds(spark, sf001):
    got = {r["month"]: r for r in K.approx_order_value_quantiles(load_shop(spark, sf001).shop_orders).collect()}
    con = duck(sf001)
    months = con.execute(
        "SELECT CAST(date_trunc('month', created_at) AS DATE) m, list(CAST(total_paid AS DOUBLE) ORDER BY total_paid) "
        "FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1"
    ).fetchall()
    assert len(got) == len(months)
    for month, values in months:
        n = len(values)
        row = got[month]
        assert row["orders"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = next(i for i in range(n) if i + 1 >= q * n)
            est = row[name]
            assert est in values
            ranks = [i for i, v in enumerate(values) if v == est]
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n
            exact = values[exact_rank]
            assert abs(est - exact) <= 0.02 * abs(exact) + 1e-9


def test_buyers_per_month_close_to_exact(spark, sf001):
    shop = load_shop(spark, sf001)
    got = {(r["month"], r["game_id"]): r["buyers"] for r in K.approx_buyers_per_month(shop.shop_orders, shop.order_items).collect()}
    exact = dict(
        ((m, g), n)
        for m, g, n in duck(sf001).execute(
            "SELECT CAST(date_trunc('month', o.created_at) AS DATE), i.game_id, count(DISTINCT i.user_id) "
            "FROM order_items i JOIN (SELECT DISTINCT id, created_at FROM shop_orders) o ON o.id = i.order_id GROUP BY 1, 2"
        ).fetchall()
    )
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= max(1, 0.1 * exact[k]) for k in exact)


def test_heavy_hitters_cover_every_game_above_one_percent(spark, sf001):
    shop = load_shop(spark, sf001)
    got = {(r["month"], r["game_id"]): r["purchases"] for r in K.approx_heavy_hitter_games(shop.shop_orders, shop.order_items).collect()}
    rows = duck(sf001).execute(
        "WITH i AS (SELECT CAST(date_trunc('month', o.created_at) AS DATE) m, game_id FROM order_items it "
        "JOIN (SELECT DISTINCT id, created_at FROM shop_orders) o ON o.id = it.order_id) "
        "SELECT m, game_id, count(*), any_value(n) FROM i JOIN (SELECT m, count(*) n FROM i GROUP BY m) USING (m) GROUP BY 1, 2"
    ).fetchall()
    for m, g, c, n in rows:
        if c > 0.01 * n:
            assert (m, g) in got and c - 0.001 * n <= got[(m, g)] <= c
        if c < 0.009 * n:
            assert (m, g) not in got
