"""Corpus preparation operators for language-model training. No other package imports them."""
