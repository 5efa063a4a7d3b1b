"""Warehouse storage layers, builds, maintenance and access control."""
