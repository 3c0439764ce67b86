"""Readers, writers, stored tables and the catalog."""
