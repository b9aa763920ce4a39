"""Operators for preparing language-model training text.

Each module holds one operator over a documents table (``doc_id``, ``text`` and
whatever else it carries). ``jobs`` applies them to the tables of a folder.
"""
