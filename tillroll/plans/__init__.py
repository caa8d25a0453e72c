"""Scheduled pipelines: daily refresh, weekly master data refresh, and monthly build and release."""
