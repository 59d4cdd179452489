"""Job entry points for a scheduler, each configured by a single file."""
