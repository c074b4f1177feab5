"""Operators that prepare text, web pages and vectors for training language models.

Each module holds one operator with a general interface; :mod:`learnlog.llm.jobs`
applies them to the tables of a folder.
"""
