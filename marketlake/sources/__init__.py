"""Sources: the stored market tables and landed files (export folders, snapshots, manifests)."""

from .tables import MarketTables

__all__ = ["MarketTables"]
