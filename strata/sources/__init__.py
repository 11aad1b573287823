"""Delivered tables, landing folders and exports."""
