"""Operators for preparing language-model training data: formatting, tokenizing, scoring, filtering, deduplicating."""
