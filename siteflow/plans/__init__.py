"""Jobs that compose operators over a folder of tables, and the periodic refresh."""
