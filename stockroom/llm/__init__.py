"""Preparation of training text: cleaning, deduplication, mixing and encoding of documents."""
