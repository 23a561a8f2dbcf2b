"""Ingestion of landed envelopes into bronze and silver, and load orchestration for all layers."""
