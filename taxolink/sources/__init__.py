"""Readers and writers for taxonomy and mapping files, deliveries, run directories and tables."""
