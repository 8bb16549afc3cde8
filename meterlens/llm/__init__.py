"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames with the columns `doc_id` and `text` (`vec_id` and `embedding` for vectors;
`page_id`, `url` and `html` for pages). Unless documented otherwise, an operator preserves all input
rows and columns and adds its output columns, overwriting any with the same name. Empty input
produces an empty result. Nothing else in the library depends on this subpackage.
"""
