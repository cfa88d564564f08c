"""Detect and redact PII: regular expressions generate candidate spans, and gradient-boosted trees classify them."""
