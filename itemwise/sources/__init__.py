"""Reading, loading, ingesting and exporting warehouse tables."""

from itemwise.sources.store import TableStore

__all__ = ["TableStore"]
