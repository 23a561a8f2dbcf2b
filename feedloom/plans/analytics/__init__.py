"""Analytics on the cleaned tables: popularity, posting activity and topics."""
