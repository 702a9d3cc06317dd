"""Readers and writers for the landing zone, CSV files and the warehouse."""
