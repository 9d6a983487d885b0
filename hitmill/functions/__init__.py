"""Column expressions for timestamps, URLs, IP addresses, status codes and report labels."""
