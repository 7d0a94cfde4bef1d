"""Preparation of text corpora for language-model training.

Each module holds one operator with its own general interface;
``wardflow.llm.queries`` applies them to whole tables of a folder. Nothing
else in the library imports this subpackage.
"""
