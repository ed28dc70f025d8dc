"""Structured Streaming jobs that keep tables up to date. Each can be stopped at any point and resumed."""
