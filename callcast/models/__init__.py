"""Forecasting, forecast evaluation, and other statistical models of call data."""
