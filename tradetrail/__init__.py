"""Spark pipelines that turn raw insider-trade filings into a lake, marts, reports and models."""

__version__ = "0.1.0"
