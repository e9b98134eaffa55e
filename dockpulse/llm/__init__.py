"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``,
``lang``, ``source``) or conversations (``conv_id``, ``turn``, ``role``,
``text``). :mod:`dockpulse.llm.jobs` applies them to a folder of Parquet tables.
"""
