"""Steps that keep rows in a task's memory deal them to more tasks as tables grow."""

import datetime as dt
import re

import pytest

from emporium.operators import spread
from emporium.plans import  reports

LINES = 300


@pytest.fixture
def shop(spark, tmp_path, monkeypatch):
    """Three lines in each of 100 completed orders, where a task takes ten rows."""
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    when = dt.datetime(2025, 3, 1, 12)
    tables = {
        "shop_orders": ([(i, 1, "COMPLETE", when, f"c{i % 40}@shop.test", None) for i in range(100)],
                        "id long, price int, status string, timestamp timestamp, email string, customer_address string"),
        "order_lines": ([(i, 2, i % 7, i // 3) for i in range(LINES)], "id long, quantity int, product_id long, order_id long"),
        "shop_products": ([(i, f"p{i}", 1) for i in range(7)], "id long, name string, price int"),
        "shop_categories": ([(i, f"c{i}") for i in range(3)], "id long, name string"),
        "product_categories": ([(i, i, i % 3) for i in range(7)], "id long, product_id long, category_id long"),
    }
    for name, (rows, columns) in tables.items():
        df = spark.createDataFrame(rows, columns)
        if "price" in df.columns:
            df = df.withColumn("price", df.price.cast("decimal(18,6)"))
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("query, least", [
    
    (reports.daily_category_units, LINES // 10),
])
def test_tasks_grow_with_the_lines(spark, shop, capsys, query, least):
    query(spark, shop).explain()
    dealt = [int(n) for n in re.findall(r"hashpartitioning\([^()]*, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)]
    assert dealt and min(dealt) >= least


def test_units_and_orders_of_a_day(spark, shop):
    got = {r.category_id: (r.units, r.orders) for r in reports.daily_category_units(spark, shop).collect()}
    baskets = [[(i % 7) % 3 for i in range(3 * o, 3 * o + 3)] for o in range(100)]
    assert got == {c: (2 * sum(b.count(c) for b in baskets), sum(c in b for b in baskets)) for c in range(3)}
