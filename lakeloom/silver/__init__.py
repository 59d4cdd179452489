"""The silver layer: typed, merged and incrementally updated source data."""
