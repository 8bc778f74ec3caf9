"""Readers for the raw feeds, the tax file and the change feeds."""
