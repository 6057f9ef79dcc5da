"""Cleaning, analysis, ML, network and streaming jobs for metro air-quality readings."""

__version__ = "0.1.0"
