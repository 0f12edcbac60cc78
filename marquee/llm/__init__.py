"""Preparing text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; ``marquee.llm.jobs``
applies them to the tables of a source folder. Nothing else in the library
depends on this subpackage.
"""
