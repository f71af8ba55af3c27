"""The expense warehouse: loading, staging, intermediate models, marts and the full build."""
