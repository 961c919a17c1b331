"""Spark jobs for ICU length-of-stay studies."""

__version__ = "0.2.0"
