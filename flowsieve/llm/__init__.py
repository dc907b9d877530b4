"""Preparing text corpora for training language models.

Each module holds one operator over tables of documents, pages or vectors;
``jobs`` applies them to the tables of a data folder.
"""
