"""Operators that turn crawled pages and raw documents into training data for language models.

Documents have an integer ``doc_id`` and a ``text``; pages have ``page_id``, ``url`` and ``html``.
Every operator first selects the columns it needs to avoid column name collisions, and empty input
produces an empty result. Each docstring describes how nulls and duplicate rows are handled.
"""
