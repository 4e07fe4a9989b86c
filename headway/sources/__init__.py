"""Readers and writers for landed stop records, extract registers and series."""
