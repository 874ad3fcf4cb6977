"""tickwise: point-in-time market analytics on Spark DataFrames.

Stock and option bars go in; clean bars, technical features, forward labels,
threshold alerts, option put/call features, scores, validations and signal
research come out. Every transform is a DataFrame -> DataFrame function that
Catalyst plans as a whole; the ``plans`` package wires them to stored tables.
"""

EXCHANGE_TZ = "America/New_York"
BENCHMARK_SYMBOL = "QIX"
