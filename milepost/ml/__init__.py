"""Severity classifier training, evaluation and maintenance, plus duration, volume and weather models."""
