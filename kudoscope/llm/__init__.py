"""Operators that turn crawled pages and documents into training data for language models.

Documents are rows with an integer `doc_id` and a `text`; pages have `page_id`, `url` and `html`.
The rest of the library does not depend on this package.
"""
