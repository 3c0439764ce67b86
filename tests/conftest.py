"""Shared test fixtures, defined in `fixtures` so that other test directories can reuse them."""

from tests.fixtures import awkward_dir, data_dir, database, empty_dir, scratch, spark

__all__ = ["awkward_dir", "data_dir", "database", "empty_dir", "scratch", "spark"]
