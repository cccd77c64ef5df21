"""Readers and writers: crawl tables, JSON array folders, URL frontiers, text sinks."""
