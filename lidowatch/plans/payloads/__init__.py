"""Plans for calling the remote services and parsing their landed payloads into tables."""
