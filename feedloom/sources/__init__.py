"""Sources and sinks: input datasets, landing files, stored tables and CSV."""
