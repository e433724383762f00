"""Spark jobs that curate semiconductor test data and report on yield."""

__version__ = "0.1.0"
