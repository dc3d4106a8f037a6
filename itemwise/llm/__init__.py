"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents or web pages; ``queries``
applies them to the tables of a data folder.
"""
