"""Structured Streaming jobs that ingest raw files from a directory and can recover from a stop at any point.

Snapshots contain rows that are years old and can themselves arrive months late, so no job sets a watermark.
Each micro-batch processes only its own rows and the state they affect, and never rereads earlier input.
"""
