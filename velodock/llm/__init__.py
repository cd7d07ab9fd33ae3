"""Operators for building language-model training data at scale.

Each module holds one operator; :mod:`velodock.llm.queries` applies them to whole tables.
Documents are rows with at least ``doc_id`` and ``text``; further columns are ignored or,
where a step filters documents, kept as they are.
"""
