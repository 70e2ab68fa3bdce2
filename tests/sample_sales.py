"""Two invented weeks of sales at one restaurant, even enough that results can be worked out by hand.

Six dishes from Monday 2026-02-09 to Sunday 2026-02-22. Each sells one number of portions on
every weekday and another on both weekend days; the second week has its own two numbers.
"""

import datetime as dt
from decimal import Decimal

# dish, category, price, (weekday, weekend day) in the first week, the same in the second
DISHES = [
    ("Walnut Ravioli", "Pasta", "9.00", (4, 6), (5, 8)),
    ("Leek Pie", "Bakery", "4.00", (6, 6), (6, 6)),
    ("Plum Soda", "Drinks", "2.00", (10, 20), (10, 25)),
    ("Beet Soup", "Soup", "5.00", (3, 2), (2, 2)),
    ("Pear Tart", "Bakery", "6.00", (2, 5), (3, 6)),
    ("Mint Tea", "Drinks", "1.50", (8, 8), (8, 10)),
]

LINE_SCHEMA = ("line_id bigint, store_id bigint, date date, till string, item_name string, "
               "category string, quantity bigint, unit_price decimal(18,4), revenue decimal(38,4)")


def sample_rows(store_id=1):
    rows = []
    for name, category, price, *weeks in DISHES:
        for day in range(14):
            quantity = weeks[day // 7][day % 7 >= 5]
            line(rows, store_id * 1000 + len(rows), store_id, (dt.date(2026, 2, 9) + dt.timedelta(day)).isoformat(), name, quantity, price, category)
    return rows


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def line(spark_rows, line_id, store, date, item, qty, price, category="C", till="T1"):
    p = Decimal(str(price))
    spark_rows.append((line_id, store, dt.date.fromisoformat(date), till, item, category, qty, p, p * qty))
    return spark_rows
