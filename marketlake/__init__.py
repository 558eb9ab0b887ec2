"""Spark-native jobs for a crypto-derivatives market-data lake.

Landed exchange replies (order books, option chains, tickers, trades, index
prices, volatility candles, instrument lists) become typed, de-duplicated,
hourly partitioned Parquet datasets; the same operators serve batch and
Structured Streaming runs, option-universe selection and capture-quality
reports.
"""

__version__ = "0.1.0"
