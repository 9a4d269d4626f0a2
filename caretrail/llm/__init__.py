"""Preparing text for training language models.

Each module is one operator over DataFrames: near-duplicate detection,
tool-call formatting, licence scans, quality rules, sharding, benchmark
decontamination, token files, secret scans, toxicity scores, byte-level
tokenization, conversation repair, language labels and the interaction of
filters. ``queries`` applies them to a folder of tables.
"""
