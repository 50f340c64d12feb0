"""Bands, tiers and window measures on small hand-built star schemas."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from sprocket.operators import cleanse
from sprocket.plans import analytics, insights
from sprocket.plans.gold import StarSchema
from sprocket.sources.schemas import GOLD_SCHEMAS

AS_OF = dt.date(2025, 7, 1)


def _star(spark, customers, products, fact):
    return StarSchema.from_gold(
        spark.createDataFrame(customers, GOLD_SCHEMAS["dim_customers"]),
        spark.createDataFrame(products, GOLD_SCHEMAS["dim_products"]),
        spark.createDataFrame(fact, GOLD_SCHEMAS["fact_sales"]),
    )


def _customer(key, birth=None, first="A", last="B"):
    return (key, key, f"CU{key}", first, last, "Germany", "Single", "Male", birth, dt.date(2020, 1, 1))


def _product(key, name="P", cost=D("10"), category="Bikes"):
    return (key, key, f"N{key}", name, "CY_CT", category, "City", "Yes", cost, "Road", dt.date(2020, 1, 1))


def _line(order, pk, ck, day, amount, qty=1, price=None):
    price = amount if price is None else price
    return (order, pk, ck, day, day, day, D(str(amount)), qty, D(str(price)))


def test_moving_average_of_yearly_means(spark):
    fact = [_line("O1", 1, 1, dt.date(2010, 5, 1), 10), _line("O2", 1, 1, dt.date(2011, 5, 1), 20),
            _line("O3", 1, 1, dt.date(2012, 5, 1), 50), _line("O4", 1, 1, dt.date(2012, 6, 1), 70)]
    star = _star(spark, [_customer(1)], [_product(1)], fact)
    out = analytics.moving_avg_price(star).collect()
    assert [r.moving_avg for r in out] == [10.0, 15.0, 30.0]
    assert [r.running_total_sales for r in out] == [D("10.00"), D("30.00"), D("150.00")]


def test_product_yoy_previous_sales_year(spark):
    fact = [_line("O1", 1, 1, dt.date(2010, 5, 1), 100), _line("O2", 1, 1, dt.date(2012, 5, 1), 150)]
    star = _star(spark, [_customer(1)], [_product(1, "Bike")], fact)
    out = analytics.product_yoy(star).collect()
    assert [(r.order_year, r.prev_year_change, r.yoy_pct_change) for r in out] == [
        (2010, "No Change", None), (2012, "Increase", D("50.00"))
    ]
    assert [r.hit_avg for r in out] == ["Below Avg", "Above Avg"]
    assert out[0].product_sales_avg == D("125.000000")


def test_cost_segments_bounds(spark):
    products = [_product(i, cost=D(c)) for i, c in enumerate(["99.99", "100", "500", "1000", "1000.01"], 1)]
    star = _star(spark, [], products, [])
    out = {r.cost_range: r.product_count for r in analytics.cost_segments(star).collect()}
    assert out == {"Below 100": 1, "100-500": 2, "500-1000": 1, "Above 1000": 1}


def test_age_segments_count_lines(spark):
    customers = [_customer(1, dt.date(2000, 12, 31)), _customer(2, None)]
    fact = [_line(f"O{i}", 1, 1, dt.date(2020, 1, 1), 10) for i in range(3)] + [_line("O9", 1, 2, dt.date(2020, 1, 1), 5)]
    star = _star(spark, customers, [_product(1)], fact)
    assert [(r.age_category, r.total_customers) for r in analytics.age_segments(star, AS_OF).collect()] == [("Young Adult", 3)]
    distinct = analytics.age_segments_distinct_customers(star, AS_OF).collect()
    assert [(r.age_category, r.total_customers) for r in distinct] == [("Young Adult", 1)]


def test_spend_segments_calendar_month_boundaries(spark):
    fact = [
        _line("O1", 1, 1, dt.date(2012, 1, 31), 2500), _line("O2", 1, 1, dt.date(2013, 1, 1), 2500),
        _line("O3", 1, 2, dt.date(2012, 1, 31), 2500), _line("O4", 1, 2, dt.date(2013, 1, 1), "2500.01"),
        _line("O5", 1, 3, dt.date(2012, 2, 1), 9000), _line("O6", 1, 3, dt.date(2013, 1, 1), 1),
        _line("O7", 1, None, dt.date(2012, 1, 1), 1),
    ]
    star = _star(spark, [_customer(1), _customer(2), _customer(3)], [_product(1)], fact)
    out = {r.cust_level: r.total_customers for r in analytics.spend_segments(star).collect()}
    assert out == {"Regular": 1, "VIP": 1, "New": 1}


def test_large_orders_give_the_same_pairs_in_blocks(spark):
    # made-up orders: one of twelve products, which is cut into blocks of three, and small ones
    rows = [("BIG", f"P{i:02}") for i in range(12)] + [("A", "P01"), ("A", "P02"), ("B", "P01"), ("B", "P02"), ("B", "P01")]
    sales = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string")
    products = spark.createDataFrame([(f"P{i:02}",) for i in range(12)], "prd_key string")
    whole, cut = (sorted(map(tuple, insights.products_bought_together(sales, products, n).collect())) for n in (1000, 3))
    assert whole == cut and len(cut) == 66
    assert cut[11][:3] == ("P01", "P02", 3)


def test_orders_are_not_joined_to_themselves_for_their_pairs(spark):
    sales, products = spark.createDataFrame([("A", "P"), ("A", "Q")], "sls_ord_num string, sls_prd_key string"), spark.createDataFrame([("P",), ("Q",)], "prd_key string")
    pairs = insights.products_bought_together(sales, products)
    joins = [x for x in pairs._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in x]
    assert joins and not any("sls_ord_num" in x for x in joins)


def test_subtotals_do_not_repeat_lines_for_every_total(spark):
    star = _star(spark, [_customer(1), _customer(2)], [_product(1), _product(2, category="Parts")], [
        _line("O1", 1, 1, dt.date(2023, 1, 1), 10), _line("O1", 2, 1, dt.date(2024, 1, 1), 5), _line("O2", 2, 2, dt.date(2024, 1, 1), 1), _line(None, 1, None, None, 2)])
    out = analytics.sales_with_subtotals(star)
    (grand,) = out.where("all_countries AND all_categories AND all_years").collect()
    assert (grand.total_sales, grand.total_orders, grand.total_customers) == (D("18.00"), 2, 2)
    assert "Expand" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_many_copies_of_a_version_keep_their_dates(spark):
    rows = [("A", 1, dt.date(2020, 1, 1), None)] * 25_000 + [("A", 2, dt.date(2021, 1, 1), None)]
    out = cleanse.derive_validity(spark.createDataFrame(rows, "k string, id int, start date, end date"), "k", "start", "end", "id")
    counts = {(r.id, r.end): r["count"] for r in out.groupBy("id", "end").count().collect()}
    assert counts == {(1, dt.date(2019, 12, 31)): 24_999, (1, dt.date(2020, 12, 31)): 1, (2, None): 1}


def test_category_share_text(spark):
    products = [_product(1, category="Bikes"), _product(2, category="Parts")]
    fact = [_line("O1", 1, 1, dt.date(2020, 1, 1), "9646"), _line("O2", 2, 1, dt.date(2020, 1, 1), "354")]
    star = _star(spark, [_customer(1)], products, fact)
    out = {r.category: r.part_of_whole for r in analytics.category_share(star).collect()}
    assert out == {"Bikes": "96.46%", "Parts": "3.54%"}
