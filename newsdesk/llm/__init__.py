"""Operators that prepare documents, pages and vectors as training data for language models."""
