"""End-to-end jobs that update the document store and feed states."""
