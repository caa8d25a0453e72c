"""Warehouse exports: client CSV extracts and category reports."""
