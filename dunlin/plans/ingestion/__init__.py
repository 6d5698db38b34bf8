"""Jobs that load files and apply change requests to the ledger."""
