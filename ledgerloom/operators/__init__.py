"""Business logic of the ledger service, implemented as DataFrame transformations."""
