"""Readers of the delivered inputs and the warehouse's managed tables."""
