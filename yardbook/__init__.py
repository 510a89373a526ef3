"""Yardbook: a football statistics warehouse on Apache Spark."""

__version__ = "0.1.0"
