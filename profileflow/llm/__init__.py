"""Operations that turn a corpus of documents into training data.

A table of documents has the columns doc_id, text, lang, source and n_chars. Unless an
operator says otherwise, a NULL text counts as an empty one, an empty table gives an
empty result, and further columns are left alone, whatever their names.
"""
