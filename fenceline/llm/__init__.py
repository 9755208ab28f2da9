"""Text corpus preparation for language models: filtering, deduplication, redaction, mixing, tokenization and scoring.

Nothing else in the library depends on this package.
"""
