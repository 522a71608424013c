"""Reusable DataFrame -> DataFrame steps the analyses are built from."""
