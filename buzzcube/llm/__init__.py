"""Preparing text collections for language-model training.

One module per operator.  Each works on any DataFrame with an integer id and a
text column; :mod:`buzzcube.llm.queries` applies them to the standard tables
with production settings.
"""
