"""DataFrame -> DataFrame operators over messages, transactions and lake records."""
