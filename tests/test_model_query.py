import pytest

from tidemark.plans import analyst
from tests.oracle import assert_same

SHOP = """
name: shop
options: {round_places: 1}
tables:
  - name: sales
    dimensions: [{name: place, expr: upper(town), data_type: string}]
    facts: [{name: amount, synonyms: [takings], expr: euros, data_type: double}]
    metrics: [{name: spread, expr: max(amount) - min(amount)}]
    filters: [{name: large, expr: amount > 1}]
"""


def test_orders_by_model(spark, tables_dir):
    assert assert_same(analyst.query_orders_by_model(spark, tables_dir), analyst.ORDERS_BY_MODEL_SQL, tables_dir)
