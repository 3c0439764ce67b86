"""Batch jobs: each reads its inputs, writes its outputs and returns a run report."""
