"""Operators for preparing language-model training data: near duplicates, decontamination,
toxicity, language, personal data, mixing, chat formatting, archives and vector search."""
