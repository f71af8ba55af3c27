"""Data quality checks on the feeds and models, and monitoring of feed deliveries."""
