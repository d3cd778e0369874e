"""Typed table scans and declared schemas."""
