"""Aggregation, chart formatting and publishing for the ten standard reports."""
