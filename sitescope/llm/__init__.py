"""Operators that prepare text for training language models.

Each module holds one operator; ``queries`` applies them to a folder of tables
(``documents``, ``embeddings``, ``labels``). Nothing else in the library
imports this subpackage.
"""
