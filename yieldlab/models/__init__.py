"""Fitted models and iterative analyses: limits, factors, clusters and forecasts."""
