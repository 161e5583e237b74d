"""Readers for the catalogue and its change logs."""
