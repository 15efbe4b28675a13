"""Commerce reports on events as the browser tag sends them."""

import datetime as dt
from decimal import Decimal

from clickbeam.operators.commerce import cart_abandonment, product_performance

SCHEMA = ("project_id string, session_id string, event_id string, ts timestamp, event_name string, product_id string, "
          "product_name string, quantity long, revenue decimal(18,4), props_string map<string,string>")


def _events(spark, rows):
    return spark.createDataFrame([("p", session, str(i), dt.datetime(2026, 1, 5, 10, i), name, product, product and product.upper(), quantity,
                                   None if revenue is None else Decimal(revenue), props)
                                  for i, (session, name, product, quantity, revenue, props) in enumerate(rows)], SCHEMA)


def test_purchases_that_list_their_products_count(spark):
    # Orders made up for this test.
    order = '[{"id":"a","name":"A","price":2.5,"quantity":3},{"product_id":"b","price":4},{"id":"a","price":2.5},{"name":"no id"}]'
    events = _events(spark, [("s", "add_to_cart", "a", 3, 2, {}), ("s", "begin_checkout", None, None, 14, {"products": order}),
                             ("s", "purchase", None, None, 14, {"products": order}), ("s", "purchase", "b", 2, 8, {}),
                             ("s", "purchase", None, None, 5, {"products": "not a list"}), ("s", "purchase", None, None, 5, {})])
    got = {r.product_id: (r.add_to_cart, r.begin_checkout, r.purchases, r.units, r.revenue) for r in product_performance(events, ["project_id"]).collect()}
    assert got == {"a": (1, 1, 1, 4, Decimal(10)), "b": (0, 1, 2, 3, Decimal(12))}


def test_removed_products_are_not_left_behind(spark):
    events = _events(spark, [("s", "add_to_cart", "a", 1, 20, {}), ("s", "add_to_cart", "b", 1, 5, {}), ("s", "remove_from_cart", "a", 1, 20, {}),
                             ("t", "remove_from_cart", "a", 1, 9, {}), ("t", "add_to_cart", "b", 1, 5, {}), ("u", "add_to_cart", "b", 1, 5, {}), ("u", "purchase", "b", 1, 5, {})])
    row = cart_abandonment(events, ["project_id"]).first()
    assert (row.cart_sessions, row.abandoned_sessions, row.abandoned_value) == (3, 2, Decimal(5))
