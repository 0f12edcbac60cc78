"""Readers of landed files and source tables, and writers of warehouse tables."""
