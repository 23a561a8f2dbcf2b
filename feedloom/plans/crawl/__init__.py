"""Crawl coverage: derive what the collectors should have fetched from the responses they landed."""
