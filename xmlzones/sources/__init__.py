"""Message topics and storage zones."""
