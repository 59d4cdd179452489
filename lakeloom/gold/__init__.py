"""The gold layer: tables served by the warehouse."""
