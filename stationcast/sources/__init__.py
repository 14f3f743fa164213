"""Readers that parse raw files, sensor readings and ingested API responses into typed rows."""
