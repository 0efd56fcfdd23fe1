"""Structured Streaming jobs over the order feed and the account change feed."""
