"""Sources and sinks: typed table reads, landed API bodies, the HTTP fetcher, table writes."""
