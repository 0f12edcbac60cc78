"""Warehouse models: DataFrame-to-DataFrame plans for the core tables, marts and reports."""
