"""Master data: resolve the brands, products and stores on receipts to canonical entities."""
