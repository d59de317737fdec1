"""Spark jobs that find the weather at the time and place of each aircraft wildlife strike."""

__version__ = "0.1.0"
