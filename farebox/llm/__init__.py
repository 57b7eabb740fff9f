"""Preparing text, vectors, web pages and conversations for model training."""
