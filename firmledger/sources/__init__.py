"""Readers for the three sources in their various formats, and table storage."""
