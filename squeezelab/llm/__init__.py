"""Operators of a training-data pipeline: cleaning, de-duplicating, scoring and encoding documents."""
