"""One-session purchase report driven by SQL text over named views.

The landed purchase and customer files are read as if they had no header, so
each header line becomes a row of NULL numbers that the filters drop. T1,
young_customers and T3 are registered as temporary views and queried by SQL,
with the report's own column names (``MedianTransTotal``, ``total_num_items``
and so on). The T3 text aggregates both sides before the join (T1 per
customer, young customers per id and age with their copy count), so neither a
very active customer nor a much-copied customer row makes a hot join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vicinity.operators import purchases
from vicinity.sources import landed
from vicinity.sources.tables import load_table

BASKET_STATS_SQL = """
SELECT TransNumItems,
       percentile_approx(TransTotal, 0.5) AS MedianTransTotal,
       MIN(TransTotal) AS MinTransTotal,
       MAX(TransTotal) AS MaxTransTotal
FROM T1
GROUP BY TransNumItems
"""

YOUNG_SPEND_SQL = """
SELECT s.CustID, y.Age,
       SUM(s.items * y.copies) AS total_num_items,
       SUM(s.money * y.copies) AS total_amount_spent
FROM (SELECT CustID, SUM(TransNumItems) AS items, SUM(CAST(TransTotal AS DOUBLE)) AS money
      FROM T1 WHERE CustID IS NOT NULL GROUP BY CustID) s
JOIN (SELECT ID, Age, COUNT(*) AS copies FROM young_customers GROUP BY ID, Age) y ON s.CustID = y.ID
GROUP BY s.CustID, y.Age
"""


def register_views(spark: SparkSession, purchase_lines: DataFrame, customer_lines: DataFrame | None = None) -> None:
    """Register T1 (and young_customers and T3 when customers are given)."""
    t1 = purchases.high_value_purchases(landed.read_purchase_lines(purchase_lines, header=False))
    t1.createOrReplaceTempView("T1")
    if customer_lines is not None:
        customers = landed.read_customer_lines(customer_lines, header=False)
        purchases.young_customers(customers).createOrReplaceTempView("young_customers")
        spark.sql(YOUNG_SPEND_SQL).createOrReplaceTempView("T3")


def purchase_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """T2 of the session: sketch median, minimum and maximum per basket size."""
    register_views(spark, load_table(spark, data_dir, "purchase_lines"))
    return spark.sql(BASKET_STATS_SQL)


def purchase_session_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """T3 of the session: items and money per young customer."""
    register_views(
        spark, load_table(spark, data_dir, "purchase_lines"), load_table(spark, data_dir, "customer_lines")
    )
    return spark.sql("SELECT CustID, Age, total_num_items, total_amount_spent FROM T3")
