"""Data quality: declarative tests, and audits of receipts and master data."""
