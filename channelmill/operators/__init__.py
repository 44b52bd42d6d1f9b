"""Skew-resistant DataFrame operators for data where one key accounts for a large fraction of the rows."""
