"""Reusable DataFrame transformations for the jobs, reports and models."""
