"""Incremental, multi-source airline analytics on PySpark.

Check-ins (CSV files), tickets (a database) and weather (a web service) are loaded into a raw
*bronze* layer, merged into one *silver* passenger table, and published as *gold* warehouse tables.
"""

__version__ = "0.1.0"
