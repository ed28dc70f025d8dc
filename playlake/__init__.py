"""A data lake for a music service, from raw JSON logs to a star schema, reports and models."""

__version__ = "0.1.0"
