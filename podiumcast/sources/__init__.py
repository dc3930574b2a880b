"""Readers and writers for landed tables, CSV season folders and the datasets that jobs maintain."""
