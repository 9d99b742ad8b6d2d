"""Composed jobs: the prediction pipeline and one entry point per query."""
