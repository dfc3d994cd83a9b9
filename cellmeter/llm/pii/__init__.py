"""PII detection and redaction: generate candidate spans, score them with boosted trees, and redact by threshold.

The corpus is processed row by row using only DataFrame functions, without a shuffle. See `redaction` for
the public API and `model` for training.
"""
