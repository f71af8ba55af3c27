"""Finance, compliance and organisation reports."""
