"""Structured Streaming jobs over landed candle pages."""
