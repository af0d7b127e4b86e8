"""Ready-to-run jobs over the landed tables and the message log."""
