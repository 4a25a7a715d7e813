"""Sources and sinks: the JSON Lines log, the event topic, the archive and the warehouse tables."""
