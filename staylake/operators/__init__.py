"""Reusable DataFrame transforms that the jobs, reports and models are built from."""
