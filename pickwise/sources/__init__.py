"""Scans of the stored and landed tables, and extraction from raw pages and payloads."""
