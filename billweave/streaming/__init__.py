"""Continuous staging of extract files as they land."""
