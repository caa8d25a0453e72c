"""Data sources: the app database, two external feeds and manually maintained lookup files."""
