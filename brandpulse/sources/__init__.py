"""Readers of landed data: tables, raw pages, extracted rows and the saved state."""
