"""Readers and parsers that turn landed lines and records into typed rows."""
