"""Operators that clean, score and mix text documents for language-model training."""
