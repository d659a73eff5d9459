"""Operators that turn web pages and documents into training data for language models.

Document operators read the columns `doc_id` (an integer) and `text`; page operators read `page_id`, `url` and `html`.
Other columns are ignored unless documented, so extra columns never collide with output columns. Functions that
filter or repeat documents preserve all input columns. Empty input produces an empty result.
"""
