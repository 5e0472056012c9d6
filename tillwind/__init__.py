"""Spark jobs for point-of-sale data, customer histories, weather feeds and a death register."""

__version__ = "0.1.0"
