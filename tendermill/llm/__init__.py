"""Turn a corpus of documents into training data for language models: clean, deduplicate, tokenize and pack it."""
