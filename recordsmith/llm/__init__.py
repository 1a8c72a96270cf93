"""Operators that turn raw web documents, pages and conversations into language-model training data."""
