"""Reports over the fleet's event log, receipts and commands."""
