"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the stored tables.  Inputs are the tables
``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text)
and ``embeddings`` (vec_id, embedding, label).
"""
