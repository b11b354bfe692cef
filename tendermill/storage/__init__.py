"""Storage layer: the document store, the run journal and published tables."""
