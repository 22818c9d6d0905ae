"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own interface; ``queries`` applies them to a folder of
tables (documents, benchmark, embeddings, conversations).
"""
