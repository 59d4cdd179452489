"""The bronze layer: incremental, restartable loads of raw rows."""
