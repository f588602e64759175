"""Preparing text for language-model training: cleaning, deduplication,
decontamination, pseudonymisation, formatting and packing of documents."""
