"""Reading tables and message logs, and writing the layered tables."""
