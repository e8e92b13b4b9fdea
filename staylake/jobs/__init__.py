"""Batch jobs that keep the tables and results up to date: download, preview, load, retransform and analyse."""
