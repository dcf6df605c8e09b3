"""Schemas, table loaders, readers and writers."""
