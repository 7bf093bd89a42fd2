"""Spark jobs that turn field-service forms into ERP documents, and report on the result."""

__version__ = "0.1.0"
