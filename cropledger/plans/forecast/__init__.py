"""Trend fitting, imputation, clustering and forecasting for the annual figures."""
