"""Typed readers for stored tables, raw vendor page parsers and partitioned sinks."""
