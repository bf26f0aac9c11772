"""Preparation of text corpora for language-model training: cleaning, near-duplicate removal,
tokenization, packing, chat formatting and vector search, each as a DataFrame operator."""
