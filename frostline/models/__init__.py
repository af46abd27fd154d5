"""Fitting, saving and applying forecast models."""
