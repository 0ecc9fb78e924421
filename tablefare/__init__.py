"""tablefare: a restaurant-order warehouse and booking-feed analytics library on Apache Spark.

Raw order exports are cleansed into a typed silver layer (with a quarantine of
rejected rows and their reasons), modelled into a gold star schema with a daily
customer snapshot (lifetime value, recency/frequency/monetary tiers, churn risk),
and summarised into report tables. Landed scheduling-API responses are flattened
into booking calls with completion metrics.

Every operator is a function from DataFrames to a DataFrame, so Catalyst plans
whole pipelines; only the runners in :mod:`tablefare.plans` trigger actions.
"""

from tablefare.config import Params

__all__ = ["Params"]
