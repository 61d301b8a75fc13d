"""Readers and writers of the feeds and reports, and parsers of landing lines."""
