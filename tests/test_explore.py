"""Exploration and trend queries on a star schema small enough to work out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from sprocket.plans import analytics, explore
from sprocket.plans.gold import StarSchema
from sprocket.sources.schemas import GOLD_SCHEMAS

DAY = dt.date
BORN = DAY(1990, 1, 1)
# made-up customers, products and lines; one line has no customer, one neither order number nor date
CUSTOMERS = [
    (1, 11, "C1", "Ann", "Lee", "France", "Single", "Female", BORN, BORN),
    (2, 12, "C2", "Bob", "Ray", "France", "Married", "Male", BORN, BORN),
    (3, 13, "C3", "Cem", "Öz", "Germany", "Single", "Male", BORN, BORN),
]
PRODUCTS = [
    (1, 21, "P1", "Bike", "CY_CT", "Cycles", "City", "Yes", D("10.00"), "Road", BORN),
    (2, 22, "P2", "Lamp", "GE_LT", "Gear", "Light", "No", D("5.00"), "Road", BORN),
    (3, 23, "P3", "Bell", "GE_LT", "Gear", "Light", "No", D("2.01"), "Road", BORN),
]
LINES = [
    ("O1", 1, 1, DAY(2023, 1, 5), 100, 1, 100), ("O1", 2, 1, DAY(2023, 1, 5), 10, 2, 5), ("O2", 2, 3, DAY(2023, 2, 1), 15, 3, 5),
    ("O3", 1, None, DAY(2023, 2, 10), 200, 2, 100), (None, 3, 3, None, 3, 1, 3),
]
EXPECTED = {
    "distinct_countries": [("France",), ("Germany",)],
    "product_hierarchy": [("Cycles", "City", "Bike"), ("Gear", "Light", "Bell"), ("Gear", "Light", "Lamp")],
    "items_sold": [(9,)],
    "avg_price": [(D("42.6"),)],
    "total_orders": [(3,)],
    "total_products": [(3,)],
    "total_cust_with_orders": [(2,)],
    "customers_by_country": [("France", 2), ("Germany", 1)],
    "customers_by_gender": [("Male", 2), ("Female", 1)],
    "products_by_category": [("Gear", 2), ("Cycles", 1)],
    "avg_cost_by_category": [("Cycles", D("10.00")), ("Gear", D("3.51"))],
    "quantity_by_country": [("Germany", 4), ("France", 3), (None, 2)],
    "quantity_by_country_product": [(None, "Bike", 2), ("France", "Lamp", 2), ("France", "Bike", 1), ("Germany", "Lamp", 3), ("Germany", "Bell", 1)],
    "top_products": [("Bike", D(300)), ("Lamp", D(25)), ("Bell", D(3))],
    "ranked_products": [("Bike", D(300), 1), ("Lamp", D(25), 2), ("Bell", D(3), 3)],
    "bottom_products": [("Bell", D(3)), ("Lamp", D(25)), ("Bike", D(300))],
    "fewest_order_customers": [(None, None, None, 1), (1, "Ann", "Lee", 1), (3, "Cem", "Öz", 1)],
    "sales_by_year_month": [(2023, 1, D(110), 1, 2, 3, D("52.5")), (2023, 2, D(215), 1, 2, 5, D("52.5"))],
    "sales_by_month_start": [(DAY(2023, 1, 1), D(110), 1, 2, 3, D("52.5")), (DAY(2023, 2, 1), D(215), 1, 2, 5, D("52.5"))],
    "running_sales_monthly": [(DAY(2023, 1, 1), D(110), D(110)), (DAY(2023, 2, 1), D(215), D(325))],
}


@pytest.fixture(scope="module")
def star(spark):
    lines = [(order, p, c, day, day, day, D(amount), n, D(price)) for order, p, c, day, amount, n, price in LINES]
    tables = {"dim_customers": CUSTOMERS, "dim_products": PRODUCTS, "fact_sales": lines}
    return StarSchema.from_gold(**{name: spark.createDataFrame(rows, GOLD_SCHEMAS[name]).coalesce(1) for name, rows in tables.items()})


@pytest.mark.parametrize("query", EXPECTED)
def test_query_gives_what_was_worked_out(star, query):
    run = getattr(explore, query, None) or getattr(analytics, query)
    assert [tuple(r) for r in run(star).collect()] == EXPECTED[query]


def test_revenue_of_customers_with_their_names(star):
    expected = [(None, D(200)), (1, D(110)), (3, D(18))]
    for query in (explore.revenue_by_customer, explore.top_customers):
        rows = query(star).collect()
        assert [(r.customer_key, r.total_revenue) for r in rows] == expected
        assert [(r.first_name, r.last_name) for r in rows] == [(None, None), ("Ann", "Lee"), ("Cem", "Öz")]
        assert rows[1].full_name == "Ann Lee"
