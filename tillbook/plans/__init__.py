"""The star schema and the jobs that build it: staging, models, merges and the end-to-end build."""
