"""Preparing text corpora for training language models.

Each module holds one operator on a table of documents or pages;
``queries`` applies them to the tables of a folder with production settings.
"""
