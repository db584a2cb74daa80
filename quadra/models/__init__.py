"""Fitting, tuning and applying the price models."""
