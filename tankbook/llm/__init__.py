"""Prepare a text corpus for training language models.

Documents have the columns ``doc_id``, ``text``, ``lang`` and ``source``. Each operator reads only
the columns it needs and treats null text as an empty string. ``queries`` runs the operators on a
directory of tables. Nothing else in the library depends on this package.
"""
