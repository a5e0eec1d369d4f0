"""Preparing text corpora for language-model training: cleaning, deduplication,
decontamination, token counting, scoring, chat formatting and source mixing."""
