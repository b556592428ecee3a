"""Schemas, readers, writers, and the logs and tables maintained by jobs."""
