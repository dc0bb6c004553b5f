"""Text-corpus operators for preparing language-model training data.

Each module holds one operator; :mod:`regkit.llm.jobs` applies them to whole tables.
"""
