"""CDC pipeline that moves changes from the logs through the raw and clean tables into the fact table."""
