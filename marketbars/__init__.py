"""marketbars: market price bars as Spark DataFrames.

Ingests exchange candle pages and instrument lists into bar tables, keeps them
current, selects a research universe, computes trend forecasts (EMA crossover,
breakout, Bollinger momentum), sizes positions to a volatility target and
evaluates the results, for every symbol at once.
"""

__version__ = "0.1.0"
