"""Warehouse storage: tables, atomic writes and the high-water mark."""
