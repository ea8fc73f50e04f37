"""Readers for stored tables and raw text feeds, and the writers for results."""
