"""Kindergarten enrolment, waiting-list and capacity reporting on Apache Spark."""

__version__ = "0.1.0"
