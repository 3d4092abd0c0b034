"""Estimators, models and distributed training loops."""
