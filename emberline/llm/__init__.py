"""Operators that prepare text for language-model training: cleaning, dedup, mixing and packing."""
