"""The thirteen standard analyses. Each reads one snapshot per city and is saved to its own directory.

Every ranking has explicit tie-breakers, so the results are deterministic.
"""
