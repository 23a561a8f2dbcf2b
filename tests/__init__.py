"""Tests for the feedloom library."""
