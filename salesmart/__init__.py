"""salesmart: a Spark-native retail warehouse.

Raw retail extracts (customers, stores, products, orders, order lines) are
landed as text (bronze), standardised, keyed, deduplicated and linked
(silver), and shaped into a sales star schema (gold) from which dashboard
reports and data-quality checks are computed.  Every step is a DataFrame
transformation built from Spark's own expressions, so Catalyst plans the
whole flow and the same code runs on a laptop or on a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
