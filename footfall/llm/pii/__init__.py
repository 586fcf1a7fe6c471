"""PII detection and redaction. See ``redaction`` for the entry points."""
