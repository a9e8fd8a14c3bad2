"""Data quality: generic checks, build-time test suites, detailed audits and profiles."""
