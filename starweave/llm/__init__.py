"""Preparation of text and vectors for training language models: scoring, de-duplication,
secret scanning, mixing, sharding, tokenizing and vector search, each as Spark jobs."""
