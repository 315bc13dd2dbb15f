"""Readers and writers for the transaction tables."""
