"""Forecasts and models trained on silver orders."""
