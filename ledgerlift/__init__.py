"""Migrate, validate and report on multi-company bookkeeping exports with Spark."""

__version__ = "0.1.0"
