"""Approximate metrics computed from fixed-size sketches, which avoid shuffling the input rows."""
