"""Schemas, raw-zone and ride readers, the lake, catalog tables, views and JDBC."""
