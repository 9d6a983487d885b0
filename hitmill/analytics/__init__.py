"""Analytical queries over request logs, implemented as DataFrame transformations."""
