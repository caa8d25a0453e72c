"""Warehouse models: staging, dimensions, the purchase fact, intermediate tables and marts."""
