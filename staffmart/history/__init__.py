"""Workforce history: daily snapshot and change feed analysis, and incrementally updated tables."""
