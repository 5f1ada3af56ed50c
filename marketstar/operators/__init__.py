"""Relational building blocks that Spark does not offer directly at scale."""
