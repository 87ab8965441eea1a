"""Typed readers: archive tables, line feeds and landed files, topic logs, sharded sources."""
