"""Readers: the shop database, its catalog, bronze snapshots and the feed."""
