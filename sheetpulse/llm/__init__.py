"""Preparing documents, pages and vectors for training language models."""
