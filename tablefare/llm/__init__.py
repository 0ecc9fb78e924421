"""Corpus operators for training-data pipelines: text, embeddings, web archives and chat."""
