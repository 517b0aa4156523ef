"""DataFrame-to-DataFrame operators on XML documents and records."""
