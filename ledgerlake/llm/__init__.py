"""Preparing text for training language models: filtering, de-duplication, mixing, scoring and packing.

Each module holds one operator with its own general interface; `jobs` applies
them to the `documents` and `pages` tables.  Nothing outside this package
imports it.
"""
