"""DataFrame operators over the merged readings table."""
