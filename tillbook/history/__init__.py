"""Fact history queries, and table maintenance jobs that run between builds."""
