"""Demand analyses based on reviews: guest volume, repeat guests and guest overlap between listings."""
