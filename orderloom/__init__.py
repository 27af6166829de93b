"""Spark jobs for e-commerce orders with line items stored as parallel arrays and a price map."""

__version__ = "0.1.0"
