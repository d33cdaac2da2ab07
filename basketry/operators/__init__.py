"""Lazy DataFrame operators of the warehouse, by layer."""
