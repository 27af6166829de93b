"""Reusable DataFrame transformations: flatten, price, deduplicate, enrich and aggregate."""
