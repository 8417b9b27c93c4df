"""Operators that prepare text for language-model training: search and near-duplicate
removal, chat formatting, quality and personal-data models, tokenising and packing."""
