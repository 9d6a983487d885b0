"""The four text reports: status, client, URL and latency."""
