"""Data-quality checks, the status of scheduled jobs, and the daily gate that combines them."""
