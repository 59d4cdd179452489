"""Storage for the data lake: bronze batches, the control log, persisted tables and the warehouse."""
