"""Reports on the ledger, price history and portfolio value history."""
