"""DataFrame-to-DataFrame building blocks: extraction, deduplication, finders, graph."""
