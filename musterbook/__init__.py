"""Spark jobs and reports for a staff directory, its account mirror and an issue tracker."""

__version__ = "0.1.0"
