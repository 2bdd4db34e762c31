"""Composed jobs: typed records or landed responses to the stored table, and reports."""
