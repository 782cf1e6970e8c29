"""Structured Streaming jobs over the payment report feed."""
