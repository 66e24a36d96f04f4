"""Readers and writers for the files and tables that jobs exchange."""
