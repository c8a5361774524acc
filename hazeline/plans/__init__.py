"""Batch jobs: the three pipeline stages, their orchestration, and maintenance of their output."""
