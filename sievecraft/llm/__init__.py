"""Operators for preparing language-model training data: de-duplication, filtering, scoring,
mixing, sharding and tokenisation of a ``documents`` table (doc_id, text, lang, source)."""
