"""DataFrame-to-DataFrame operators. Nothing here reads the clock or collects a fact table."""
