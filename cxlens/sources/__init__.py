"""Reading and writing the sources and the layered tables."""

from cxlens.sources.tables import read_source, read_sources

__all__ = ["read_source", "read_sources"]
