"""Spark analytics for an insurance warehouse.

Raw customer, policy, claim and offer extracts become a star schema (staged models,
dimensions, facts and marts) at a valuation date; on top of it sit audits of the raw
data, declared data tests, KPI reports, offer-uniqueness flags, history and streaming
jobs. Every operator is a DataFrame function built from Spark's own expressions.
"""

__version__ = "0.1.0"
