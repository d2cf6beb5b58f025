"""Forecast revisions, accuracy and correction models."""
