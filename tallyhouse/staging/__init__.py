"""The staging layer: the latest source snapshot with surrogate keys, rebuilt on every load."""
